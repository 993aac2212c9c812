"""All URLs in these tests are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from roomtide.functions.columns import alias_columns
from roomtide.llm.boosting import BoostingLearner
from roomtide.llm.queries import URL_RULES
from roomtide.llm.urls import (
    UrlRule,
    fit_url_model,
    classify_urls,
    label_by_host_words,
    extract_lexical_features,
)
from tests.llm.corpus import create_df, generate_text

PAGES_SCHEMA = "page_id long, url string"
LABELLED_SCHEMA = "page_id long, url string, blocked boolean"
URL_RULE_CASES = [
    ("http://A.Com/x?y#z", "a.com", "/x", "com/", "allow"),
    ("http://example.com/en/1", "example.com", "/en/1", "example.com/en/", "block"),
    ("http://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", "block"),
    (
        "//x://a.www.example.com/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://net/fr/a\nb://c", "net", "/fr/a\nb://c", "net/fr/", "block"),
    ("http://a.net/es", "a.net", "/es", None, "allow"),
    ("http://a.com?to=/x", "a.com", "", None, "allow"),
    ("http://Ü.com:80/", "Ü.com:80", "/", None, "allow"),
    ("http://a.org/" + "x" * 100_000, "a.org", "/" + "x" * 100_000, None, "allow"),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def labelled(n):
    rng = random.Random(n)
    name = generate_text(n, 1).strip(".")
    urls = [
        f"https://{name}.org/news/{n}.html",
        f"https://www.{name}.com/{name}?page={n}",
        f"https://{name}.net/{name}/",
        f"http://{rng.getrandbits(64):x}.com/{name}",
        f"https://{name}.zip/news/{n}.html",
        f"https://{name}.org/news/{n}.exe",
        f"https://{name}.net/r?a=1&b=2&c={n}&d=4",
    ]
    return n, urls[n % 7], n % 7 >= 3


@pytest.fixture(scope="module")
def untrained(spark):
    return fit_url_model(create_df(spark, [], LABELLED_SCHEMA))


def test_longest_matching_rule_takes_precedence(spark, untrained):
    pages = create_df(spark, [(None, url) for url, *_ in URL_RULE_CASES], PAGES_SCHEMA)
    classified = classify_urls(pages, untrained, URL_RULES).collect()
    assert Counter(row[1:5] for row in classified) == Counter(
        case[1:] for case in URL_RULE_CASES
    )


def test_handles_tied_rules_and_empty_input(spark, untrained):
    pages = create_df(spark, [(1, "http://a.com/")], PAGES_SCHEMA)
    rules = [UrlRule("block", "a.com"), UrlRule("allow", "a.com")]
    assert classify_urls(pages, untrained, rules).first().verdict == "block"
    assert classify_urls(create_df(spark, [], PAGES_SCHEMA), untrained).collect() == []


def test_classifies_unseen_urls_by_lexical_features(spark, either_join):
    edge_cases = [(1, None, True), (2, "http://a.org/", None), labelled(3)]
    training = create_df(
        spark, [*map(labelled, range(700)), *edge_cases], LABELLED_SCHEMA
    )
    model = fit_url_model(training, max_examples=500)
    classified = classify_urls(
        create_df(spark, map(labelled, range(700, 1000)), LABELLED_SCHEMA), model
    ).collect()
    assert (
        sum((row.verdict == "block") == (row.page_id % 7 >= 3) for row in classified)
        >= 297
    )


def test_lexical_features(spark):
    features = extract_lexical_features(
        *map(lit, ("x://a-a.12a./p/q?u=1&v#w&z", "a-a.12a.", "/p/q"))
    )
    actual = spark.range(1).select(*alias_columns(**features)).first().asDict()
    expected = {
        "host_depth": 2,
        "path_depth": 2,
        "parameters": 2,
        "host_digit_ratio": 0.25,
    }
    assert expected.items() <= actual.items()
    assert actual["host_entropy"] == pytest.approx(3 / 8 * np.log2(8 / 3) + 0.5 + 9 / 8)


def test_weak_labels_match_whole_words_of_the_host(spark):
    urls = {
        "http://Big-Casino7.example/": True,
        "http://roads.example/casino": False,
        "": False,
    }
    assert (
        dict(
            label_by_host_words(
                create_df(spark, enumerate(urls), PAGES_SCHEMA)
            ).collect()
        )
        == urls
    )


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((3000, 3))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    model = BoostingLearner().fit(features[:2000], labels[:2000])
    assert (
        (model.probabilities(features[2000:]) >= 0.5) == labels[2000:]
    ).mean() > 0.97

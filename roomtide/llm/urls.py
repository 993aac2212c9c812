"""Filter URLs with explicit rules, falling back to gradient-boosted trees on URL features.

The host runs from the first ``://`` to the next ``/``, ``?``, ``#`` or the end of the URL, with ASCII
letters lowercased. The path follows it, up to ``?``, ``#`` or the end. Both are empty if the URL is
null or has no ``://``.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    arrays_overlap,
    arrow_udf,
    avg,
    coalesce,
    col,
    concat,
    count,
    greatest,
    length,
    lit,
    log2,
    regexp_count,
    regexp_extract,
    replace,
    split,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from roomtide.functions.columns import alias_columns, make_struct
from roomtide.llm.boosting import BoostedTrees, BoostingLearner
from roomtide.operators.lookups import measured_join
from roomtide.storage.scratch import stored

THRESHOLD = 0.5
MAX_EXAMPLES = 50_000
# Hostname keywords typical of gambling, adult, pharmacy, spam and advertising sites.
ABUSE_WORDS = (
    "ads",
    "adult",
    "bet",
    "bets",
    "betting",
    "casino",
    "escort",
    "gambling",
    "jackpot",
    "payday",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "warez",
    "xxx",
)
# Pseudocount used to smooth each suffix's block rate towards the global rate.
_PRIOR_URL_COUNT = 50
_SUFFIX_COLUMNS = ("host_suffix", "path_suffix")


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, matching paths with the prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The name reported in the ``rule`` output column."""
        return self.host + self.path


@dataclass(frozen=True)
class SuffixStatistics:
    """The relative frequency and block rate of each top-level domain and file extension."""

    block_rate: float
    tables: dict[str, DataFrame]


@dataclass(frozen=True)
class UrlModel:
    """Suffix statistics and boosted trees fitted on labelled URLs."""

    suffixes: SuffixStatistics
    trees: BoostedTrees


def label_by_host_words(
    urls: DataFrame, keywords: Sequence[str] = ABUSE_WORDS
) -> DataFrame:
    """Derive weak ``blocked`` labels from hostname keywords, for when reviewed labels are unavailable."""
    host_words = split("host", "[^a-z]+")
    is_blocked = arrays_overlap(host_words, lit(list(keywords)))
    return _parse_urls(urls).select("url", is_blocked.alias("blocked"))


def fit_url_model(
    examples: DataFrame,
    learner: BoostingLearner = BoostingLearner(),
    max_examples: int = MAX_EXAMPLES,
) -> UrlModel:
    """Fit a model on the ``url`` and ``blocked`` columns, ignoring rows where either is null.

    Suffix statistics use all examples. The trees are fitted on a hash-based sample of at most
    ``max_examples`` distinct examples. With no examples, the model allows every URL.
    """
    labelled_df = _parse_urls(
        examples.select("url", col("blocked").cast("int")).dropna(), "blocked"
    )
    suffix_stats = _compute_suffix_statistics(labelled_df)
    hashed_df = labelled_df.distinct().withColumn("draw", xxhash64("url", "blocked"))
    features_df = _with_features(
        hashed_df.orderBy("draw").limit(max_examples), suffix_stats, "draw"
    )
    sample = features_df.select("draw", "features", "blocked").toArrow().sort_by("draw")
    feature_matrix = _to_feature_matrix(sample["features"].combine_chunks())
    return UrlModel(
        suffix_stats, learner.fit(feature_matrix, sample["blocked"].to_numpy())
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` for each row.

    The longest matching rule determines the verdict, with ties broken by list order. If no rule
    matches, ``rule`` is null and the URL is blocked when the model's ``score >= threshold``.
    A null URL is treated as an empty string.
    """
    trees = model.trees

    def predict_proba(features: pa.Array) -> pa.Array:
        return pa.array(trees.probabilities(_to_feature_matrix(features)))

    scored_df = _with_features(
        _parse_urls(pages, "page_id"), model.suffixes, "page_id"
    ).withColumns(
        {
            "fitting": _match_longest_rule(rules),
            "score": arrow_udf(predict_proba, "double")("features"),
        }
    )
    model_verdict = when(col("score") >= threshold, "block").otherwise("allow")
    return scored_df.select(
        "page_id",
        "host",
        "path",
        *alias_columns(
            rule="fitting.name", verdict=coalesce("fitting.verdict", model_verdict)
        ),
        "score",
    )


def extract_lexical_features(
    url: Column, host: Column, path: Column
) -> dict[str, Column]:
    """Return the feature columns that depend only on the URL string, keyed by name."""

    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def digit_ratio(text: Column) -> Column:
        return count_matches(text, "[0-9]") / greatest(length(text), lit(1))

    query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    return {
        "url_length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "query_length": length(query),
        "host_depth": count_matches(host, "[^.]+"),
        "path_depth": count_matches(path, "[^/]+"),
        "host_hyphens": count_matches(host, "-"),
        "url_digit_ratio": digit_ratio(url),
        "host_digit_ratio": digit_ratio(host),
        "url_entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "parameters": count_matches(query, "[^&;]+"),
    }


def _parse_urls(urls: DataFrame, *passthrough_cols: str) -> DataFrame:
    url = coalesce(col("url").cast("string"), lit(""))
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    host = translate(host, ascii_uppercase, ascii_lowercase)
    return urls.select(
        *passthrough_cols, *alias_columns(url=url, host=host, path=path)
    ).withColumns(
        {
            "host_suffix": substring_index("host", ".", -1),
            "path_suffix": regexp_extract("path", r"\.([^./]*)\z", 1),
        }
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    dot_prefixed_host = concat(lit("."), "host")
    rule_matches = [
        when(
            dot_prefixed_host.endswith(f".{rule.host}")
            & col("path").startswith(rule.path),
            make_struct(name=lit(rule.name), verdict=lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return coalesce(
        *rule_matches, lit(None).cast("struct<name: string, verdict: string>")
    )


def _entropy(text: Column) -> Column:
    """Compute the character-level Shannon entropy, in bits."""
    characters = array_remove(array_distinct(split(text, "")), "")
    probabilities = transform(
        characters, lambda c: 1 - length(replace(text, c)) / length(text)
    )
    return aggregate(probabilities, lit(0.0), lambda acc, p: acc - p * log2(p))


def _compute_suffix_statistics(labelled_df: DataFrame) -> SuffixStatistics:
    total, block_rate = labelled_df.agg(count("*"), zeroifnull(avg("blocked"))).first()
    smoothed_rate = (F.sum("blocked") + _PRIOR_URL_COUNT * block_rate) / (
        count("*") + _PRIOR_URL_COUNT
    )
    share = count("*") / max(total, 1)
    tables = {
        key: stored(
            labelled_df.groupBy(key)
            .agg(smoothed_rate, share)
            .toDF(key, f"{key}_rate", f"{key}_share")
        )
        for key in _SUFFIX_COLUMNS
    }
    return SuffixStatistics(block_rate, tables)


def _with_features(
    parsed_df: DataFrame, suffix_stats: SuffixStatistics, salt_col: str
) -> DataFrame:
    features = list(
        extract_lexical_features(col("url"), col("host"), col("path")).values()
    )
    for join_key, lookup_df in suffix_stats.tables.items():
        parsed_df = measured_join(parsed_df, lookup_df, [join_key], salt_by=[salt_col])
        features.append(coalesce(f"{join_key}_rate", lit(suffix_stats.block_rate)))
        features.append(zeroifnull(f"{join_key}_share"))
    return parsed_df.withColumn("features", array(*features).cast("array<double>"))


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    values = features.flatten().to_numpy()
    return values.reshape(len(features), len(values) // max(len(features), 1))

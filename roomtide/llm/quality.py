"""Document quality filters, implemented using only built-in Spark functions.

A document must pass two base rules, on length and repetition, and must be similar to trusted text.
Similarity is the mean log-likelihood ratio of its hashed unigrams and bigrams under two multinomial
models: one fitted on trusted documents and one on the raw corpus.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    flatten,
    floor,
    greatest,
    length,
    lit,
    log2,
    pmod,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from roomtide.functions.columns import (
    bind,
    alias_columns,
    numeric_array_literal,
    make_struct,
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
NUM_BUCKETS = 2**15
# Smoothing added to each trusted count, and proportionally to each raw count, to damp rare n-grams.
PSEUDO_COUNT = 5.0
# In nats per n-gram. Text that is equally likely under both models scores 0, apart from noise.
MIN_SCORE = -0.25

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = "[#*$%&|<>]"
# Punctuation runs are separate tokens and case is preserved: both help distinguish junk from prose.
_TOKEN_PATTERN = r"[\p{L}\p{N}\p{M}]+|[^\x20\x09-\x0D\p{L}\p{N}\p{M}]+"


@dataclass(frozen=True)
class RatioModel:
    """The log ratio of trusted to raw probability for each hash bucket."""

    log_ratios: list[float]

    def score(self, text: Column) -> Column:
        """Return the mean log ratio of a text's n-grams, or 0 if it has none."""
        log_ratios = numeric_array_literal(self.log_ratios, "double")

        def mean_log_ratio(buckets: Column) -> Column:
            total = aggregate(
                buckets, lit(0.0), lambda acc, bucket: acc + log_ratios[bucket]
            )
            return total / greatest(size(buckets), lit(1))

        return bind(ngram_buckets(text, len(self.log_ratios)), mean_log_ratio)


def fit_ratio_model(
    trusted_docs: DataFrame,
    raw_docs: DataFrame,
    buckets: int = NUM_BUCKETS,
    pseudo_count: float = PSEUDO_COUNT,
) -> RatioModel:
    """Fit the model on the ``text`` n-grams of both DataFrames, collecting one row per bucket.

    If either DataFrame has no n-grams, all texts score 0 and only the base rules apply.
    """
    labelled_dfs = [
        df.select(
            explode(ngram_buckets(_text_or_empty(), buckets)).alias("bucket"),
            lit(is_trusted),
        )
        for df, is_trusted in ((trusted_docs, True), (raw_docs, False))
    ]
    ngrams = labelled_dfs[0].union(labelled_dfs[1]).toDF("bucket", "trusted")
    counts = ngrams.groupBy("bucket").agg(
        count_if("trusted"), count_if(~col("trusted"))
    )
    rows = counts.collect()

    log_ratios = [0.0] * buckets
    trusted_total = sum(row[1] for row in rows)
    raw_total = sum(row[2] for row in rows)
    if trusted_total and raw_total:
        for bucket, trusted_count, raw_count in rows:
            expected = raw_count * trusted_total / raw_total
            ratio = (trusted_count + pseudo_count) / (expected + pseudo_count)
            log_ratios[bucket] = round(math.log(ratio), 5)
    return RatioModel(log_ratios)


def score_quality(
    docs: DataFrame, model: RatioModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return text statistics, a quality ``score`` and a ``kept`` flag for each input row.

    Words are delimited by ASCII whitespace. ``word_chars`` counts their code points,
    ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an
    earlier line, and ``n_repeat_words`` the words in trigrams that occur more than once.
    A score of exactly ``min_score`` passes. A null or empty text has no words and fails.
    """
    metrics = docs.select(
        "doc_id",
        *alias_columns(
            words=_compute_word_stats(_text_or_empty()),
            n_symbols=regexp_count(_text_or_empty(), lit(_SYMBOL_PATTERN)).cast("long"),
            n_dup_lines=_count_repeated_lines(_text_or_empty()).cast("long"),
            score=model.score(_text_or_empty()),
        ),
    )
    failed = _fails_base_rules(col("words"))
    return metrics.select(
        "doc_id",
        "words.n_words",
        "words.word_chars",
        "n_symbols",
        "n_dup_lines",
        "words.n_repeat_words",
        *alias_columns(base_failed=failed, kept=~failed & (col("score") >= min_score)),
        "score",
    )


def drop_low_quality(
    docs: DataFrame, model: RatioModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that ``score_quality`` keeps, with all their columns, without a shuffle."""
    failed = bind(_compute_word_stats(_text_or_empty()), _fails_base_rules)
    return docs.filter(~failed & (model.score(_text_or_empty()) >= min_score))


def ngram_buckets(text: Column, buckets: int) -> Column:
    """Return the hash buckets of a text's unigrams, followed by those of its bigrams."""

    def assign_buckets(hashes: Column) -> Column:
        unigrams = transform(hashes, lambda token_hash: pmod(token_hash, lit(buckets)))
        bigrams = _map_sliding_windows(
            hashes, 2, lambda *pair: pmod(F.hash(*pair), lit(buckets))
        )
        return concat(unigrams, bigrams)

    tokens = regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)
    return bind(transform(tokens, lambda token: F.hash(token)), assign_buckets)


def _text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def _map_sliding_windows(
    items: Column, width: int, func: Callable[..., Column]
) -> Column:
    """Apply ``func`` to the elements of each sliding window of an array."""
    first_items = F.slice(items, 1, greatest(size(items) - (width - 1), lit(0)))
    return transform(
        first_items,
        lambda first, i: func(
            first, *(items[i + offset] for offset in range(1, width))
        ),
    )


def _fails_base_rules(words: Column) -> Column:
    too_repetitive = (
        100 * words["n_repeat_words"] > MAX_REPEAT_PERCENT * words["n_words"]
    )
    return (words["n_words"] < MIN_WORDS) | too_repetitive


def _compute_word_stats(text: Column) -> Column:
    def build_stats(words: Column) -> Column:
        return make_struct(
            n_words=size(words).cast("long"),
            word_chars=length(array_join(words, "")).cast("long"),
            n_repeat_words=_count_repeated_words(words).cast("long"),
        )

    normalized = regexp_replace(text, r"[\x09-\x0D]", " ")
    return bind(array_remove(split(normalized, " "), ""), build_stats)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Sorting trigrams by hash makes duplicates adjacent, for texts of any length. Each trigram's
    position replaces the low bits of its hash, because primitive values sort fastest.
    """

    def count_covered_words(
        hashes: Column, position_mask: Column, keys: Column
    ) -> Column:
        def get_position(n: Column) -> Column:
            return keys[n].bitwiseAND(position_mask).cast("int")

        indices = sequence(lit(1), size(keys) - 1)
        duplicate_indices = F.filter(
            indices, lambda n: hashes[get_position(n)] == hashes[get_position(n - 1)]
        )
        spans = transform(
            duplicate_indices,
            lambda n: array(
                *(get_position(m) + k for m in (n - 1, n) for k in range(3))
            ),
        )
        return size(array_distinct(flatten(spans)))

    def sort_and_count(hashes: Column, position_mask: Column) -> Column:
        keys = transform(
            hashes, lambda h, i: h.bitwiseOR(position_mask) - position_mask + i
        )
        return bind(
            sort_array(keys),
            lambda sorted_keys: count_covered_words(hashes, position_mask, sorted_keys),
        )

    trigram_hashes = _map_sliding_windows(words, 3, xxhash64)
    mask_expr = F.pow(2, floor(log2(size(words))) + 1).cast("long") - 1
    n_repeated = bind(
        trigram_hashes,
        lambda hashes: bind(mask_expr, lambda mask: sort_and_count(hashes, mask)),
    )
    return when(size(words) > 3, n_repeated).otherwise(0)


def _count_repeated_lines(text: Column) -> Column:
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)
    )
    return bind(
        non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
    )

"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts with next-byte counts. A text is assigned to the language
whose static tree encodes it in the fewest bits. Each byte is encoded in the longest context where
it was observed, after an escape from each longer context (method C, with exclusion).

Counts are never pruned. Trees whose measured size is small enough are broadcast; larger ones stay
in a table that is joined on the n-gram. Both strategies give the same code lengths.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    expr,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    shiftright,
    sort_array,
    when,
    zeroifnull,
)

from roomtide.functions.columns import alias_columns, make_struct
from roomtide.llm.batches import (
    CHUNK_BYTES,
    BroadcastModel,
    eight_byte_windows,
    find,
    lengths_to_offsets,
    map_chunks,
    sum_segments,
    iter_spans,
    unpack_binary,
)
from roomtide.llm.tables import sanitize_text
from roomtide.operators.lookups import lookup_join
from roomtide.storage.scratch import staging, stored

UNDETERMINED = "und"
ORDER = 4
# Broadcast threshold: models with more n-gram counts than this are joined instead.
MAX_COUNTS = 4_000_000


@dataclass(frozen=True)
class _ContextLevel:
    """Counts for one context length. An n-gram is a context plus next byte, packed big-endian."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    kinds: np.ndarray
    # Total count of this context's symbols in the next shorter context, excluded after an escape.
    ruled_out: np.ndarray


class ContextTree:
    """One language's PPM tree, built from sorted n-grams and their counts per context length."""

    def __init__(self, ngram_counts: list[tuple[np.ndarray, np.ndarray]]) -> None:
        self._levels: list[_ContextLevel] = []
        for length, (ngrams, counts) in enumerate(ngram_counts):
            if not len(ngrams):
                break
            contexts, n_symbols = np.unique(ngrams >> 8, return_counts=True)
            suffix_counts = np.zeros_like(counts)
            if length:
                lower_order = self._levels[-1]
                suffix_counts = lower_order.counts[
                    np.searchsorted(lower_order.grams, _ngram_suffix(ngrams, length))
                ]
            totals, excluded_counts = (
                sum_segments(n, lengths_to_offsets(n_symbols))
                for n in (counts, suffix_counts)
            )
            self._levels.append(
                _ContextLevel(
                    ngrams, counts, contexts, totals, n_symbols, excluded_counts
                )
            )

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the exact code length of each n-gram's last byte given its context."""
        probs = np.ones(len(ngrams))
        pending = np.arange(len(ngrams))
        excluded_counts, n_excluded_symbols = np.zeros((2, len(ngrams)), np.int64)
        for length, level in reversed(list(enumerate(self._levels))):
            suffixes = _ngram_suffix(ngrams[pending], length + 1)
            context_idx, has_context = find(level.contexts, suffixes >> 8)
            ngram_idx, has_ngram = find(level.grams, suffixes)
            n_symbols = np.where(
                has_context, level.kinds[context_idx] - n_excluded_symbols, 0
            )
            counts = np.where(has_ngram, level.counts[ngram_idx], n_symbols)
            total = level.totals[context_idx] - excluded_counts + n_symbols
            # Escaping from an unseen context, or one with no new symbols, costs zero bits.
            probs[pending] *= np.divide(
                counts, total, out=np.ones(len(counts)), where=n_symbols > 0
            )
            excluded_counts = (level.ruled_out[context_idx] * has_context)[~has_ngram]
            n_excluded_symbols = (level.kinds[context_idx] * has_context)[~has_ngram]
            pending = pending[~has_ngram]
        probs[pending] /= 256 - n_excluded_symbols
        return -np.log2(probs)


@dataclass(frozen=True)
class LanguageModel:
    """An in-memory model with one context tree per language, in alphabetical order."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the total code length in bits of each text (rows) per language (columns)."""
        bits = np.zeros((len(texts), len(self.trees)))
        for ngrams, offsets in _iter_ngrams(texts, self.order):
            encoded = pa.array(ngrams).dictionary_encode()
            # Lookups are several times faster when the n-grams are sorted.
            distinct, inverse = np.unique(
                encoded.dictionary.to_numpy(), return_inverse=True
            )
            indices = inverse[encoded.indices.to_numpy()]
            for column, tree in enumerate(self.trees.values()):
                bits[:, column] += sum_segments(
                    tree.bits(distinct).take(indices), offsets
                )
        return bits

    def identify(self, texts: pa.Array) -> pa.Array:
        """Return each text's most likely language and its posterior under a uniform prior."""
        bits = self.code_lengths(texts)
        posterior = 1 / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(axis=1)
        best_lang = pa.array(list(self.trees)).take(bits.argmin(axis=1))
        return pa.StructArray.from_arrays(
            [best_lang, pa.array(posterior)], ["lang", "score"]
        )


@dataclass(frozen=True)
class StoredLanguageModel:
    """Trees too large to broadcast, as tables keyed by ``lang``, ``length`` and n-gram or context."""

    order: int
    languages: list[str]
    counts: DataFrame
    contexts: DataFrame

    def bits(self, ngrams: DataFrame) -> DataFrame:
        """Compute ``ContextTree.bits`` per language for each distinct ``gram``, using joins."""
        scored = ngrams.select(col("gram").alias("whole")).distinct()
        scored = scored.withColumn("lang", explode(lit(self.languages))).select(
            "*",
            *alias_columns(
                chance=lit(1.0), waiting=lit(True), out_count=lit(0), out_kinds=lit(0)
            ),
        )
        prob = col("chance")
        is_pending = col("waiting")
        for length in range(self.order, -1, -1):
            ngram = col("whole") % 256 ** (length + 1)
            scored = scored.withColumns(
                {"gram": ngram, "context": shiftright(ngram, 8)}
            )
            for table, join_key in ((self.counts, "gram"), (self.contexts, "context")):
                level = table.filter(col("length") == length).drop("length")
                scored = lookup_join(scored, level, ["lang", join_key])
            n_symbols = zeroifnull(col("kinds") - col("out_kinds"))
            level_prob = coalesce("n", n_symbols) / (
                col("total") - col("out_count") + n_symbols
            )
            scored = scored.select(
                "whole",
                "lang",
                *alias_columns(
                    chance=prob
                    * when(is_pending & (n_symbols > 0), level_prob).otherwise(1.0),
                    waiting=is_pending & col("n").isNull(),
                    out_count=zeroifnull("ruled_out"),
                    out_kinds=zeroifnull("kinds"),
                ),
            )
        bits = -log2(prob / when(is_pending, 256 - col("out_kinds")).otherwise(1))
        by_language = sort_array(collect_list(make_struct(lang=col("lang"), bits=bits)))
        return scored.groupBy(col("whole").alias("gram")).agg(
            by_language["bits"].alias("bits")
        )

    def code_lengths(self, texts: DataFrame) -> DataFrame:
        """Return ``bits`` per language for each non-empty ``text``, keyed by its unique ``row`` id."""
        ngrams = _count_ngrams_per_text(texts, self.order)
        sums = [F.sum(col("n") * col("bits")[i]) for i in range(len(self.languages))]
        scored = lookup_join(ngrams, self.bits(ngrams), ["gram"])
        return scored.groupBy("row").agg(array(*sums).alias("bits"))


def fit_language_model(
    docs: DataFrame, order: int = ORDER, max_counts: int = MAX_COUNTS
) -> LanguageModel | StoredLanguageModel:
    """Fit a model with contexts of up to ``order`` bytes on every ``text`` that has a ``lang``.

    ``max_counts`` only controls where the counts are stored: in memory up to that limit, and in
    the shared directory above it.
    """
    if not 1 <= order <= 6:
        raise ValueError("the order must be from 1 to 6")
    with staging(docs.sparkSession) as stage:
        counts = stage(_count_ngrams(docs, order))
        sizes = dict(counts.groupBy("lang").count().collect())
        if sum(sizes.values()) > max_counts:
            contexts = stored(_aggregate_context_counts(counts))
            return StoredLanguageModel(order, sorted(sizes), stored(counts), contexts)
        trees = {lang: _collect_tree(counts, lang, order) for lang in sorted(sizes)}
    return LanguageModel(order, trees)


def identify_languages(
    docs: DataFrame, model: LanguageModel | StoredLanguageModel
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and its probability ``score`` for each input row.

    Ties go to the language that sorts first. Texts that are null or contain no letters are labelled
    ``und`` with score 0, as are all texts if the model has no languages.
    """
    has_letter = col("text").rlike(r"\p{L}")
    if isinstance(model, StoredLanguageModel):
        row_id = monotonically_increasing_id()
        with staging(docs.sparkSession) as stage:
            # doc_id may be duplicated or null, so add row ids and materialize to keep them stable.
            with_row_ids = docs.select(
                "doc_id",
                *alias_columns(row=row_id, text=sanitize_text(), lettered=has_letter),
            )
            texts = stage(with_row_ids)
            scored = texts.drop("text").join(model.code_lengths(texts), "row", "left")
            return stored(
                _select_predictions(_with_best_language(scored, model.languages))
            )
    if not model.trees:
        return docs.select(
            "doc_id", *alias_columns(lang_pred=lit(UNDETERMINED), score=lit(0.0))
        )
    broadcast_model = BroadcastModel(docs.sparkSession, model)
    prediction = map_chunks(
        lambda texts: broadcast_model.value.identify(texts),
        "lang string, score double",
        sanitize_text(),
    )
    return _select_predictions(
        docs.select("doc_id", *alias_columns(best=prediction, lettered=has_letter))
    )


def _select_predictions(predictions: DataFrame) -> DataFrame:
    return predictions.select(
        "doc_id",
        when(col("lettered"), col("best.lang"))
        .otherwise(UNDETERMINED)
        .alias("lang_pred"),
        when(col("lettered"), col("best.score")).otherwise(0.0).alias("score"),
    )


def _with_best_language(scored: DataFrame, languages: list[str]) -> DataFrame:
    """Add the ``best`` prediction from per-language ``bits``, as in ``LanguageModel.identify``."""
    min_bits = col("least")
    lang = element_at(lit(languages), array_position("bits", min_bits).cast("int"))
    normalizer = aggregate(
        "bits", lit(0.0), lambda acc, bits: acc + F.pow(2.0, min_bits - bits)
    )
    scored = scored.withColumn("least", array_min("bits"))
    return scored.withColumn("best", make_struct(lang=lang, score=1 / normalizer))


def _collect_tree(counts: DataFrame, lang: str, order: int) -> ContextTree:
    lang_counts = (
        counts.filter(col("lang") == lang).drop("lang").toArrow().sort_by("gram")
    )
    levels = [
        lang_counts.filter(pc.field("length") == length) for length in range(order + 1)
    ]
    return ContextTree([(x["gram"].to_numpy(), x["n"].to_numpy()) for x in levels])


def _aggregate_context_counts(counts: DataFrame) -> DataFrame:
    """Compute ``total``, ``kinds`` and ``ruled_out`` per context, as in ``_ContextLevel``."""
    suffix_counts = counts.select(
        "lang",
        *alias_columns(length=col("length") + 1, end=col("gram"), in_shorter=col("n")),
    )
    with_suffix = counts.withColumn("end", expr("gram % shiftleft(1L, 8 * length)"))
    return (
        lookup_join(with_suffix, suffix_counts, ["lang", "length", "end"])
        .groupBy("lang", "length", shiftright("gram", 8).alias("context"))
        .agg(
            *alias_columns(
                total=F.sum("n"), kinds=count("*"), ruled_out=F.sum("in_shorter")
            )
        )
    )


def _count_ngrams_per_text(texts: DataFrame, order: int) -> DataFrame:
    """Count each highest-order ``gram`` per ``row`` as ``n``. Long texts emit partial counts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ngrams, offsets in _iter_ngrams(batch["text"], order):
                encoded = pa.array(ngrams).dictionary_encode()
                text_indices = np.repeat(np.arange(len(batch)), np.diff(offsets))
                keys, n = np.unique(
                    text_indices << 32 | encoded.indices.to_numpy(), return_counts=True
                )
                row_id = batch["row"].take(keys >> 32)
                ngram = encoded.dictionary.take(_ngram_suffix(keys, 4))
                yield pa.record_batch({"row": row_id, "gram": ngram, "n": n})

    return texts.select("row", "text").mapInArrow(
        count_partition, "row long, gram long, n long"
    )


def _count_ngrams(docs: DataFrame, order: int) -> DataFrame:
    """Count highest-order n-grams per language, then aggregate by suffix for the lower orders."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                for all_ngrams, _ in _iter_ngrams(
                    batch["text"].filter(pc.equal(batch["lang"], lang)), order
                ):
                    ngrams, n = pc.value_counts(all_ngrams).flatten()
                    yield pa.record_batch(
                        {"lang": pa.repeat(lang, len(n)), "gram": ngrams, "n": n}
                    )

    labelled = docs.select(
        col("lang").cast("string"), sanitize_text().alias("text")
    ).dropna()
    partial_counts = labelled.mapInArrow(
        count_partition, "lang string, gram long, n long"
    )
    suffixes = [
        make_struct(length=lit(length), gram=col("gram") % 256 ** (length + 1))
        for length in range(order + 1)
    ]
    return (
        partial_counts.groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .select("lang", "n", inline(array(*suffixes)))
        .groupBy("lang", "length", "gram")
        .agg(F.sum("n").alias("n"))
    )


def _iter_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded-size chunks of n-grams: each byte with the ``order`` bytes preceding it.

    Each chunk comes with offsets that map its n-grams to their source texts.
    """
    data, offsets = unpack_binary(texts)
    for start, end in iter_spans(offsets, CHUNK_BYTES):
        padding = np.zeros(max(7 - start, 0), np.uint8)
        windows = eight_byte_windows(
            np.concatenate([padding, data[max(start - 7, 0) : end]])
        )
        ngrams = windows.astype(np.uint64).view(np.int64)
        # Left-pad each text with 0xFF, a byte that never occurs in UTF-8.
        for n_text_bytes in range(1, order + 1):
            positions = offsets[:-1] + (n_text_bytes - 1)
            ngrams[positions[(start <= positions) & (positions < end)] - start] |= (
                -1 << 8 * n_text_bytes
            )
        yield _ngram_suffix(ngrams, order + 1), offsets.clip(start, end) - start


def _ngram_suffix(ngrams: np.ndarray, n_bytes: int) -> np.ndarray:
    return ngrams & (256**n_bytes - 1)

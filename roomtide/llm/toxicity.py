"""Score toxicity with sparse logistic regression on hashed unigrams, bigrams and skip-grams.

Most insults are rare, so each word also emits stem features shared by its inflections, and features
are scaled during training by their toxic-to-clean log-count ratio (Wang and Manning, 2012). A word
that appears in a few toxic texts and no clean ones therefore outweighs the common words around it.

The L1 penalty of FTRL-proximal keeps the model sparse, so it is broadcast and full texts are scored
without a shuffle. Each score depends only on its own text. It is the maximum over the full text and
its sliding windows, so a toxic passage is not diluted in a long document.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, log, octet_length, xxhash64

from roomtide.functions.columns import alias_columns
from roomtide.llm.batches import (
    BroadcastModel,
    iter_chunks,
    find,
    lengths_to_offsets,
    pack_binary,
    map_chunks,
)
from roomtide.llm.ftrl import FtrlLearner, logistic, prior_log_odds
from roomtide.llm.hashing import chain, split_words, hash_strings
from roomtide.llm.tables import sanitize_text
from roomtide.storage.scratch import cached, staging

THRESHOLD = 0.5
MAX_EXAMPLES = 12_000
MAX_SAMPLE_BYTES = 40 * 2**20
# Bigrams, and skip-grams with a one-word gap.
_PAIR_DISTANCES = (1, 2)
_PAIR_VALUE = 0.5
# Prefix lengths in characters. Stemming by truncation needs no language-specific rules.
_STEM_LENGTHS = (4, 6)
_SHORT_TEXT_WORDS = 100
# Minimum window size; smaller windows cause false positives in long clean texts.
_WINDOW_WORDS = 200
_FEATURE_FILTER_SIZE = 2**20
_MODEL_SCHEMA = "features binary, weights binary, intercept double"


@dataclass(frozen=True)
class _Occurrences:
    """The row, last-word position and hash of each feature occurrence, plus each row's word count."""

    rows: np.ndarray
    positions: np.ndarray
    features: np.ndarray
    n_words: np.ndarray

    def values(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, hash and value of each row's distinct features."""
        keys, counts = np.unique(self.rows << 32 | self.features, return_counts=True)
        rows = keys >> 32
        length_factor = np.sqrt(
            _SHORT_TEXT_WORDS / np.maximum(self.n_words, _SHORT_TEXT_WORDS)
        )
        values = (
            (1 + np.log(counts))
            * length_factor[rows]
            * np.where(keys & 1, _PAIR_VALUE, 1)
        )
        return rows, keys.astype(np.uint32), values.astype(np.float32)

    def in_windows(self, width: int) -> tuple[np.ndarray, "_Occurrences"]:
        """Split rows longer than ``width`` words into sliding windows with 50% overlap.

        Returns each window's source row index, and the occurrences with one row per window.
        """
        stride = width // 2
        n_windows = np.where(self.n_words > width, (self.n_words - 1) // stride, 0)
        offsets = lengths_to_offsets(n_windows)
        source_rows = np.repeat(np.arange(len(n_windows)), n_windows)
        window_starts = (np.arange(len(source_rows)) - offsets[source_rows]) * stride
        candidate_windows = self.positions // stride - np.array([[0], [1]])
        in_bounds = (candidate_windows >= 0) & (
            candidate_windows < n_windows[self.rows]
        )
        occurrence_indices = np.nonzero(in_bounds)[1]
        window_indices = (
            offsets[self.rows[occurrence_indices]] + candidate_windows[in_bounds]
        )
        positions = self.positions[occurrence_indices] - window_starts[window_indices]
        n_words = np.minimum(self.n_words[source_rows] - window_starts, width)
        return source_rows, _Occurrences(
            window_indices, positions, self.features[occurrence_indices], n_words
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse logistic model with its non-zero weights sorted by ascending 32-bit feature hash."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    @cached_property
    def _sieve(self) -> np.ndarray:
        return (
            np.bincount(
                self.features % _FEATURE_FILTER_SIZE, minlength=_FEATURE_FILTER_SIZE
            )
            > 0
        )

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return each text's maximum toxicity probability over the full text and its windows.

        The window size doubles up to the text length, which also detects widely scattered insults.
        """
        occurrences = _find_feature_occurrences(texts, self._sieve)
        margins = self._margins(occurrences)
        width = _WINDOW_WORDS
        while width < occurrences.n_words.max(initial=0):
            source_rows, windows = occurrences.in_windows(width)
            np.maximum.at(margins, source_rows, self._margins(windows))
            width *= 2
        return pa.array(logistic(margins))

    def _margins(self, occurrences: _Occurrences) -> np.ndarray:
        rows, features, values = occurrences.values()
        indices, is_known = find(self.features, features)
        terms = self.weights[indices[is_known]] * values[is_known]
        return self.intercept + np.bincount(
            rows[is_known], terms, len(occurrences.n_words)
        )


@dataclass(frozen=True)
class _FeatureSpace:
    """The feature hashes selected for training, in ascending order, and their scale factors."""

    features: np.ndarray
    scales: np.ndarray


def fit_toxicity_model(
    examples: DataFrame,
    learner: FtrlLearner = FtrlLearner(),
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = MAX_SAMPLE_BYTES,
) -> ToxicityModel:
    """Fit a model on the ``text`` and ``toxic`` columns, ignoring rows not labelled 0 or 1.

    Training uses a stratified sample of at most ``max_examples`` full texts and ``max_bytes`` in
    total, which also bounds the model size. Each class gets half of each limit. Sampling is
    hash-based, so it deduplicates texts and is independent of partitioning. With no examples nothing
    is predicted toxic; with examples of only one class, that class is always predicted.
    """
    spark = examples.sparkSession
    with staging(spark) as stage:
        sample = stage(_draw_sample(examples, max_examples // 2, max_bytes // 2))
        if sample.isEmpty():
            return ToxicityModel(
                np.zeros(0, np.uint32), np.zeros(0), prior_log_odds(np.zeros(0))
            )
        feature_space = BroadcastModel(spark, _select_toxic_features(sample))
        return _fit(
            sample.select("draw", "toxic", _vectorize_text(feature_space)),
            feature_space,
            learner,
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``) for each row.

    Null or empty text is scored using only the intercept.
    """
    scored_df = docs.select("doc_id", _score(docs, model).alias("score"))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter to rows scoring below ``threshold``, keeping all columns. Requires no shuffle."""
    return docs.filter(_score(docs, model) < threshold)


def extract_text_features(
    texts: pa.Array, feature_filter: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, hash and value of each text's distinct features, sorted by row and hash.

    Words are lowercased runs of letters and digits. Values are log-scaled term frequencies,
    normalized by the square root of the text length. If ``feature_filter`` is given, a hash is
    counted only when ``feature_filter[hash % len(feature_filter)]`` is true.
    """
    return _find_feature_occurrences(texts, feature_filter).values()


def _find_feature_occurrences(
    texts: pa.Array, feature_filter: np.ndarray | None
) -> _Occurrences:
    words, offsets = split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pN\pM ]+", " ")
    )
    dict_array = words.dictionary_encode()
    vocabulary = dict_array.dictionary
    vocab_indices = dict_array.indices.to_numpy()
    word_hashes = hash_strings(vocabulary)[vocab_indices]
    n_words = np.diff(offsets)
    word_to_row = np.repeat(np.arange(len(texts)), n_words)
    positions = np.arange(len(word_hashes))

    # The lowest bit of a feature hash distinguishes word pairs (1) from single words (0).
    key_arrays = [positions << 32 | _truncate_hashes(word_hashes) & ~1]
    for length in _STEM_LENGTHS:
        stem_hashes = hash_strings(pc.utf8_slice_codeunits(vocabulary, 0, length))
        stem_hashes = _truncate_hashes(chain(stem_hashes, np.uint64(length))) & ~1
        has_stem = pc.utf8_length(vocabulary).to_numpy() >= length
        key_arrays.append(
            (positions << 32 | stem_hashes[vocab_indices])[has_stem[vocab_indices]]
        )
    for distance in _PAIR_DISTANCES:
        pair_hashes = chain(
            word_hashes[:-distance] + np.uint64(distance), word_hashes[distance:]
        )
        is_same_row = word_to_row[:-distance] == word_to_row[distance:]
        key_arrays.append(
            (positions[distance:] << 32 | _truncate_hashes(pair_hashes) | 1)[
                is_same_row
            ]
        )
    if feature_filter is not None:
        key_arrays = [
            keys[feature_filter[keys % len(feature_filter)]] for keys in key_arrays
        ]

    keys = np.concatenate(key_arrays)
    rows = word_to_row[keys >> 32]
    return _Occurrences(
        rows, (keys >> 32) - offsets[rows], keys.astype(np.uint32), n_words
    )


def _truncate_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(32)).view(np.int64)


def _score(docs: DataFrame, model: ToxicityModel) -> Column:
    broadcast_model = BroadcastModel(docs.sparkSession, model)
    return map_chunks(
        lambda texts: broadcast_model.value.probabilities(texts),
        "double",
        sanitize_text(),
    )


def _draw_sample(
    examples: DataFrame, rows_per_class: int, bytes_per_class: int
) -> DataFrame:
    labelled_df = examples.select(
        *alias_columns(text=sanitize_text(), toxic=col("toxic").cast("int"))
    )
    labelled_df = labelled_df.withColumn("draw", xxhash64("text", "toxic"))
    sampled_hashes = []
    with cached(
        labelled_df.select("draw", octet_length("text"), "toxic").distinct()
    ) as sizes:
        for label in (0, 1):
            candidates = (
                sizes.filter(col("toxic") == label)
                .orderBy("draw")
                .limit(rows_per_class)
            )
            remaining_bytes = bytes_per_class
            for row_hash, size, _ in candidates.collect():
                if size <= remaining_bytes:
                    sampled_hashes.append(row_hash)
                    remaining_bytes -= size
    sample_keys = examples.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(sampled_hashes, pa.int64())})
    )
    return labelled_df.join(broadcast(sample_keys), "draw").distinct()


def _count_features_by_class(sample: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``clean`` examples that contain each ``feature``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in (0, 1):
                for texts in iter_chunks(
                    batch["text"].filter(pc.equal(batch["toxic"], label))
                ):
                    features, doc_counts = np.unique(
                        extract_text_features(texts)[1], return_counts=True
                    )
                    class_counts = {
                        "toxic": doc_counts * label,
                        "clean": doc_counts * (1 - label),
                    }
                    yield pa.record_batch(
                        {"feature": features.view(np.int32), **class_counts}
                    )

    counts = sample.select("text", "toxic").mapInArrow(
        count_partition, "feature int, toxic long, clean long"
    )
    return counts.groupBy("feature").agg(
        *alias_columns(toxic=F.sum("toxic"), clean=F.sum("clean"))
    )


def _select_toxic_features(sample: DataFrame) -> _FeatureSpace:
    """Select features that occur in multiple examples and are overrepresented in the toxic class.

    Each scale is a log-count ratio, smoothed with one pseudocount split between the classes. Features
    associated with the clean class are dropped, so benign words cannot offset a nearby insult.
    """
    toxic, clean = col("toxic"), col("clean")
    with cached(_count_features_by_class(sample).filter(toxic + clean > 1)) as counts:
        (toxic_fraction,) = counts.agg(F.sum(toxic) / F.sum(toxic + clean)).first()
        if toxic_fraction in (None, 0, 1):
            return _FeatureSpace(np.zeros(0, np.uint32), np.zeros(0, np.float32))
        scale = log(
            (toxic / toxic_fraction + 1) / (clean / (1 - toxic_fraction) + 1)
        ).cast("float")
        selected = (
            counts.select("feature", scale.alias("scale")).filter("scale > 0").toArrow()
        )
    features = selected["feature"].to_numpy().view(np.uint32)
    order = np.argsort(features)
    return _FeatureSpace(features[order], selected["scale"].to_numpy()[order])


def _vectorize_text(feature_space: BroadcastModel[_FeatureSpace]) -> Column:
    """Encode ``text`` as a sparse vector of packed ``feature_space`` indices and scaled values."""

    def vectorize(texts: pa.Array) -> pa.Array:
        rows, features, values = extract_text_features(texts)
        indices, is_known = find(feature_space.value.features, features)
        indices = indices[is_known].astype(np.int32)
        scaled_values = values[is_known] * feature_space.value.scales[indices]
        offsets = lengths_to_offsets(np.bincount(rows[is_known], minlength=len(texts)))
        packed = [pack_binary(array, offsets) for array in (indices, scaled_values)]
        return pa.StructArray.from_arrays(packed, ["places", "values"])

    return map_chunks(vectorize, "places binary, values binary", col("text")).alias(
        "vector"
    )


def _fit(
    vectors: DataFrame,
    feature_space: BroadcastModel[_FeatureSpace],
    learner: FtrlLearner,
) -> ToxicityModel:
    """Fit in a single task, since online learning is sequential, and collect the non-zero weights."""

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        rows.sort(key=lambda row: row["draw"])
        examples = [
            (
                np.frombuffer(row["places"], np.int32),
                np.frombuffer(row["values"], np.float32),
            )
            for row in rows
        ]
        labels = np.array([row["toxic"] for row in rows])
        features = feature_space.value.features
        scales = feature_space.value.scales
        weights, intercept = learner.fit(examples, labels, len(features))
        packed_nonzero = (
            [array[weights != 0].tobytes()] for array in (features, weights * scales)
        )
        yield pa.record_batch(
            [*packed_nonzero, [intercept]], names=["features", "weights", "intercept"]
        )

    training_df = vectors.select("draw", "toxic", "vector.*").repartition(1)
    (model_row,) = training_df.mapInArrow(fit_partition, _MODEL_SCHEMA).collect()
    features = np.frombuffer(model_row.features, np.uint32)
    weights = np.frombuffer(model_row.weights)
    return ToxicityModel(features, weights, model_row.intercept)

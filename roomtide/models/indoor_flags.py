"""Classify readings as indoor or outdoor from their temperature and timestamp.

The model is a hierarchical lookup table of indoor probabilities. The first level splits on the
best single temperature threshold; further levels add temperature bin, month and day part. Each
level is shrunk towards its parent, so sparse cells back off to a coarser estimate. The finer
levels are used only if they outperform the threshold alone on a validation split of the training
data.
"""

import logging
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    dayofmonth,
    floor,
    hour,
    lead,
    lit,
    month,
    size,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from roomtide.functions.columns import alias_columns, numeric_array_literal
from roomtide.functions.numbers import is_finite
from roomtide.operators.readings import (
    INDOOR,
    OUTDOOR,
    normalised_side,
    filter_valid_time,
)
from roomtide.operators.shaping import create_small_df
from roomtide.schemas import BIGINT, DOUBLE, INT, columns
from roomtide.storage.scratch import eager_checkpoint, staging

log = logging.getLogger(__name__)

# Equal-frequency bins over the training data. With the threshold, 12 months and 4 day parts, the
# model has at most 65 * 12 * 4 cells, which keeps it small enough to broadcast.
NUM_TEMP_BINS = 64
HOURS_PER_PART = 6
_FEATURE_COLUMNS = ["above", "band", "month", "part"]
# Weight of the parent level's probability, as a pseudo-count of readings.
PRIOR_WEIGHT = 4.0
# Days of the month divisible by this are held out for testing. The day after each is a training
# day that is also used to validate the finer levels.
HOLD_OUT_EVERY = 5


@dataclass(frozen=True)
class ClassificationResult:
    """The classified readings and the accuracy on those that have a label."""

    rows: DataFrame
    accuracy: float | None


def classify_flags(readings: DataFrame) -> ClassificationResult:
    """Train on a split of the labelled readings, then classify the held-out and unlabelled ones."""
    fold = col("fold")
    examples = filter_valid_time(readings.filter(is_finite("temp"))).withColumns(
        {"label": normalised_side(), "fold": dayofmonth("noted_at") % HOLD_OUT_EVERY}
    )
    has_label = col("label").isNotNull()
    examples = _add_features(
        examples, *_fit_threshold_and_bins(examples.filter(has_label & (fold != 0)))
    )
    counts = eager_checkpoint(
        examples.filter(has_label)
        .groupBy(*_FEATURE_COLUMNS, "fold")
        .agg(*_label_count_aggs())
    )

    validation_split = [counts.filter(fold == 1), counts.filter(fold > 1)]
    use_all_features = (
        _compute_accuracy(*validation_split, len(_FEATURE_COLUMNS)) or 0
    ) > (_compute_accuracy(*validation_split, 1) or 0)
    train_counts = counts.filter(fold != 0)
    depth = len(_FEATURE_COLUMNS) if use_all_features else 1
    accuracy = _compute_accuracy(counts.filter(fold == 0), train_counts, depth)
    log.info("accuracy on the held-out flagged readings: %s", accuracy)

    predictions = _predict(
        examples.filter(~has_label | (fold == 0)), train_counts, depth
    )
    output_cols = [
        "id",
        "room_id",
        "noted_at",
        "temp",
        "label",
        "p_indoor",
        "predicted",
    ]
    return ClassificationResult(predictions.select(*output_cols), accuracy)


def _label_count_aggs() -> list[Column]:
    return alias_columns(n=count("*"), n_indoor=count_if(col("label") == INDOOR))


def _fit_threshold_and_bins(train_df: DataFrame) -> tuple[float, list[float]]:
    """Return the threshold that maximizes training accuracy and the upper bin edges.

    Both are derived from cumulative sums over the distinct temperatures. The sums are computed per
    range partition, and only one row per partition is collected to the driver.
    """
    spark = train_df.sparkSession
    counts_by_temp = (
        train_df.groupBy("temp").agg(*_label_count_aggs()).repartitionByRange("temp")
    )
    indoor_margin = 2 * col("n_indoor") - col("n")
    with staging(spark) as stage:
        partitioned_df = stage(
            counts_by_temp.withColumns(
                {"lead": indoor_margin, "range": spark_partition_id()}
            )
        )
        totals = (
            partitioned_df.groupBy("range")
            .agg(F.sum("n"), F.sum("lead"), F.min("temp"))
            .collect()
        )
        if not totals:
            return 0.0, []
        partition_ids, counts, margins, min_temps = zip(*sorted(totals), strict=True)
        prefix_sums = (accumulate(sums, initial=0) for sums in (counts, margins))
        partition_offsets = create_small_df(
            spark,
            columns(range=INT, n_before=BIGINT, lead_before=BIGINT, following=DOUBLE),
            list(
                zip(partition_ids, *prefix_sums, [*min_temps[1:], None], strict=False)
            ),
        )

        temp_window = Window.partitionBy("range").orderBy("temp")
        next_temp = coalesce(lead("temp").over(temp_window), "following", "temp")
        cumulative_df = partitioned_df.join(partition_offsets, "range").select(
            "n",
            *alias_columns(
                cut=col("temp") / 2 + next_temp / 2,
                n_below=col("n_before") + F.sum("n").over(temp_window),
                lead_below=col("lead_before") + F.sum("lead").over(temp_window),
            ),
        )

        def bin_index(n_below: Column) -> Column:
            return floor(n_below * NUM_TEMP_BINS / (sum(counts) + 1))

        split_score = F.abs(sum(margins) - 2 * col("lead_below"))
        is_bin_edge = bin_index(col("n_below")) > bin_index(col("n_below") - col("n"))
        threshold = F.min(struct(-split_score, "cut"))["cut"]
        return cumulative_df.agg(
            threshold, collect_list(when(is_bin_edge, col("cut")))
        ).first()


def _add_features(
    readings: DataFrame, threshold: float, bin_edges: list[float]
) -> DataFrame:
    temp = col("temp")
    return readings.withColumns(
        {
            "above": temp > threshold,
            "band": size(
                F.filter(
                    numeric_array_literal(bin_edges, "double"), lambda edge: edge < temp
                )
            ),
            "month": month("noted_at"),
            "part": floor(hour("noted_at") / HOURS_PER_PART),
        }
    )


def _predict(features_df: DataFrame, train_counts: DataFrame, depth: int) -> DataFrame:
    """Add ``p_indoor`` and ``predicted`` using the first ``depth`` levels of ``train_counts``."""
    scored_df = features_df.withColumn("p_indoor", lit(0.5))
    for join_keys in (_FEATURE_COLUMNS[: n + 1] for n in range(depth)):
        level_counts = train_counts.groupBy(*join_keys).agg(
            *alias_columns(seen=F.sum("n"), indoors=F.sum("n_indoor"))
        )
        smoothed_count = zeroifnull("indoors") + PRIOR_WEIGHT * col("p_indoor")
        scored_df = (
            scored_df.join(broadcast(level_counts), join_keys, "left")
            .withColumn(
                "p_indoor", smoothed_count / (zeroifnull("seen") + PRIOR_WEIGHT)
            )
            .drop("seen", "indoors")
        )
    prediction = when(col("p_indoor") >= 0.5, INDOOR).otherwise(OUTDOOR)
    return scored_df.withColumn("predicted", prediction)


def _compute_accuracy(
    test_counts: DataFrame, train_counts: DataFrame, depth: int
) -> float | None:
    """Compute accuracy from per-cell counts, since all readings in a cell share a prediction."""
    n, n_indoor = col("n"), col("n_indoor")
    n_correct = when(col("predicted") == INDOOR, n_indoor).otherwise(n - n_indoor)
    return (
        _predict(test_counts, train_counts, depth)
        .agg(F.sum(n_correct) / F.sum(n))
        .first()[0]
    )

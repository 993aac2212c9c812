"""Tests that sketches meet their error bounds and models beat their baselines on held-out data."""

import os
import random
from collections import Counter
from datetime import date
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from roomtide.models.forecast import forecast_daily_means
from roomtide.models.indoor_flags import classify_flags
from roomtide.models.kmeans import kmeans
from roomtide.queries.catalog import QUERIES
from roomtide.schemas import RAW_READING_SCHEMA
from roomtide.session import temporary_settings
from roomtide.sources.tables import read_table
from tests.brute_force import json_documents, readings
from tests.brute_force.values import (
    parse_day_first_timestamp,
    is_finite,
    group_by,
    mean,
)
from tests.support import assert_rows_equal, create_df, read_table_rows

JANUARY = date(2024, 1, 1), date(2024, 1, 30)


@pytest.fixture(scope="module")
def sample_dir():
    """Return the path to a sample large enough to fill sketches and measure accuracy reliably."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


def assert_rank_within(values, estimate, prob, error):
    assert sum(value < estimate for value in values) <= (prob + error) * len(values) + 1
    assert (
        sum(value <= estimate for value in values) >= (prob - error) * len(values) - 1
    )


def test_approx_percentile_trim_has_bounds_within_tolerance_and_exact_counts(
    spark, data_dir
):
    temps = [
        row["temp"]
        for row in readings.filter_indoor(read_table_rows(data_dir, "sensor_readings"))
    ]
    rows = QUERIES["approx_percentile_trim"](spark, data_dir).collect()
    assert len(rows) == bool(temps)
    for row in rows:
        assert_rank_within(temps, row.p5, 0.05, 0.001)
        assert_rank_within(temps, row.p95, 0.95, 0.001)
        trimmed = [temp for temp in temps if row.p5 <= temp <= row.p95]
        assert_rows_equal(
            [row], [(len(temps), row.p5, row.p95, len(trimmed), mean(trimmed))]
        )


def test_monthly_quantiles_from_daily_sketches_are_within_tolerance(spark, data_dir):
    history = read_table_rows(data_dir, "reading_history")
    valid_rows = [
        row for row in history if row["noted_date"] and is_finite(row["temp"])
    ]
    months = group_by(valid_rows, lambda row: row["noted_date"].replace(day=1))
    rows = QUERIES["approx_monthly_quantiles"](spark, data_dir).collect()
    expected = [
        (month, pct, len(months[month])) for month in months for pct in (5, 50, 95)
    ]
    assert_rows_equal([row[:3] for row in rows], expected)
    for row in rows:
        temps = [reading["temp"] for reading in months[row.month_start]]
        assert_rank_within(temps, row.temp, row.pct / 100, 0.02)


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    raw = read_table_rows(data_dir, "sensor_readings")
    months = group_by(raw, lambda row: f"{row['landed_at']:%Y-%m}") | group_by(
        raw, lambda _: "all"
    )
    rows = QUERIES["approx_distinct_readings"](spark, data_dir).collect()
    assert_rows_equal(
        [row[:2] for row in rows], [(month, len(months[month])) for month in months]
    )
    for month, _, *estimates in rows:
        exact = [
            len({row[name] for row in months[month]} - {None})
            for name in ("id", "room_id")
        ]
        assert estimates == pytest.approx(exact, rel=0.03)


def test_all_frequent_foods_and_no_rare_ones_are_reported(spark, data_dir):
    pets = json_documents.iter_pet_objects(read_table_rows(data_dir, "pet_documents"))
    counts = Counter(
        food for _, _, pet in pets for food in json_documents.get_foods(pet)
    )
    total = counts.total()
    rows = QUERIES["approx_frequent_foods"](spark, data_dir).collect()
    assert {row.food for row in rows} >= {
        food for food in counts if counts[food] >= 0.01 * total
    }
    for food, n_mentions, n_total in rows:
        assert n_total == total and counts[food] >= 0.005 * total
        assert abs(n_mentions - counts[food]) <= 0.005 * total


def compute_best_kmeans_cost(points, k, n_init=20):
    rng, costs = np.random.default_rng(1), []
    for _ in range(n_init):
        centroids = points[rng.choice(len(points), k, replace=False)]
        for _ in range(50):
            sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = sq_distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == c].mean(axis=0) for c in np.unique(labels)]
            )
        costs.append(sq_distances.min(axis=1).sum())
    return min(costs)


def test_room_clustering_cost_is_close_to_best_of_random_restarts(spark, data_dir):
    rows = QUERIES["room_profile_clusters"](spark, data_dir).collect()
    curves = readings.build_room_curves(read_table_rows(data_dir, "sensor_readings"))
    assert_rows_equal([row[:5] for row in rows], curves)
    if rows:
        medians = np.array([row[1:5] for row in rows])
        features = medians - medians.mean(axis=1, keepdims=True)
        labels = np.array([row.cluster_id for row in rows])
        k = min(4, len(np.unique(features, axis=0)))
        assert set(labels) == set(range(k))
        centroids = np.array(
            [features[labels == label].mean(axis=0) for label in labels]
        )
        distances = np.linalg.norm(features - centroids, axis=1)
        assert [row.distance for row in rows] == pytest.approx(distances, abs=1e-9)
        assert (distances**2).sum() <= 1.05 * compute_best_kmeans_cost(
            features, k
        ) + 1e-9


def test_kmeans_has_low_cost_and_is_independent_of_partitioning(spark):
    rng = random.Random(2)
    points = [(rng.gauss(n % 3 * 3, 1), rng.gauss(0, 1)) for n in range(1500)] + [
        (900.0, 900.0)
    ]
    df = create_df(spark, "x double, y double", points)
    clusterings = (kmeans(df.repartition(n), ["x", "y"], 4) for n in (1, 5))
    runs = [sorted(clustering.collect()) for clustering in clusterings]
    assert [row.cluster_id for row in runs[0]] == [row.cluster_id for row in runs[1]]
    cost = sum(row.distance**2 for row in runs[0])
    assert cost <= 1.05 * compute_best_kmeans_cost(np.array(points), 4)


def test_cluster_count_does_not_exceed_distinct_points(spark):
    clustered = kmeans(
        create_df(spark, "x double", [(0.1,)] * 3 + [(0.1 + 1e-12,)]), ["x"], 4
    )
    assert sorted(Counter(row.cluster_id for row in clustered.collect()).items()) in (
        [(0, 3), (1, 1)],
        [(0, 1), (1, 3)],
    )


def split_flag_examples(data_dir):
    """Split valid readings into training and scoring (id, room_id, noted_at, temp, label) rows."""
    training, scoring = [], []
    for row in read_table_rows(data_dir, "sensor_readings"):
        noted_at = parse_day_first_timestamp(row["noted_date"])
        flag = (row["out_in"] or "").lower()
        if noted_at and is_finite(row["temp"]):
            label = flag if flag in ("in", "out") else None
            split = training if label and noted_at.day % 5 else scoring
            split.append((row["id"], row["room_id"], noted_at, row["temp"], label))
    return training, scoring


def test_every_unflagged_and_held_out_reading_is_classified(spark, data_dir):
    rows = QUERIES["indoor_flag_classifier"](spark, data_dir).collect()
    assert_rows_equal([row[:5] for row in rows], split_flag_examples(data_dir)[1])
    assert all(0 <= row.p_indoor <= 1 for row in rows)
    assert all(
        row.predicted == ("in" if row.p_indoor >= 0.5 else "out") for row in rows
    )


def test_classifier_beats_threshold_baseline_without_label_leakage(spark, sample_dir):
    training, scoring = split_flag_examples(sample_dir)
    sorted_examples = sorted(example[3:] for example in training)
    gains = np.cumsum([1 if label == "out" else -1 for _, label in sorted_examples])
    threshold, _ = sorted_examples[gains.argmax()]
    baseline_accuracy = mean(
        (temp > threshold) == (label == "in") for *_, temp, label in scoring if label
    )

    raw = read_table(spark, sample_dir, "sensor_readings")
    result = classify_flags(raw)
    is_correct = [
        row.predicted == row.label for row in result.rows.collect() if row.label
    ]
    assert (
        result.accuracy == pytest.approx(mean(is_correct))
        and result.accuracy > baseline_accuracy + 0.02
    )

    is_held_out = col("noted_date").rlike(r"^\d?[05]-")
    masked_result = classify_flags(
        raw.withColumn("out_in", when(~is_held_out, col("out_in")))
    )
    assert_rows_equal(
        masked_result.rows.drop("label"), result.rows.drop("label").collect()
    )


@pytest.mark.parametrize(("threshold", "warm_side"), [(20.5, "In"), (75.0, "Out")])
def test_classifier_has_perfect_accuracy_on_threshold_separable_flags(
    spark, threshold, warm_side
):
    rng = random.Random(4)
    cold_side = {"In": "Out", "Out": "In"}[warm_side]
    temps = [threshold + (rng.randrange(-40, 40) + 0.5) / 8 for _ in range(3000)]
    rows = [
        (None, None, f"{n % 28 + 1}-{n % 11 + 1}-2023 {n % 24}:00", temp, flag)
        for n, temp in enumerate(temps)
        for flag in [warm_side if temp > threshold else cold_side]
    ]
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert classify_flags(create_df(spark, RAW_READING_SCHEMA, rows)).accuracy == 1


def test_every_day_with_enough_history_gets_a_finite_forecast(spark, data_dir):
    valid_rows = readings.filter_valid_history(
        read_table_rows(data_dir, "reading_history")
    )
    expected = []
    for room, rows in group_by(valid_rows, lambda row: row["location"]).items():
        days = sorted(group_by(rows, lambda row: row["noted_date"]).items())
        means = [mean(row["temp"] for row in day_rows) for _, day_rows in days]
        expected += [
            (room, day, means[n], means[n - 1])
            for n, (day, _) in enumerate(days)
            if n >= 7 and JANUARY[0] <= day <= JANUARY[1]
        ]
    rows = QUERIES["room_temp_forecast"](spark, data_dir).collect()
    assert_rows_equal([row[:4] for row in rows], expected)
    assert all(is_finite(row.predicted) for row in rows)


def test_forecast_beats_previous_day_baseline_without_lookahead(spark, sample_dir):
    history = read_table(spark, sample_dir, "reading_history")
    cutoff = date(2024, 1, 15)
    forecast = forecast_daily_means(history, *JANUARY)
    rows = forecast.rows.collect()
    assert forecast.error == pytest.approx(
        mean(abs(row.predicted - row.actual) for row in rows)
    )
    assert forecast.error < 0.9 * forecast.baseline_error

    shifted_temp = col("temp") + when(col("noted_date") >= cutoff, 30).otherwise(0)
    shifted_forecast = forecast_daily_means(
        history.withColumn("temp", shifted_temp), *JANUARY
    )
    up_to_cutoff = col("noted_date") <= cutoff
    before, after = (
        run.rows.filter(up_to_cutoff).drop("actual")
        for run in (forecast, shifted_forecast)
    )
    assert_rows_equal(after, before.collect())

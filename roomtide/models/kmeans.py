"""Deterministic k-means for low-dimensional data.

A single k-means run often converges to a poor local optimum, and MLlib's result also depends on
partitioning. This implementation batches many runs: each pass over the points is one aggregation
by run and cluster, and only centroids are collected. Randomness is derived from hashing the points.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    from_json,
    lit,
    log,
    pmod,
    posexplode,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from roomtide.functions.columns import alias_columns

NUM_INITS = 20
# Round away floating-point differences from summation order so the means are reproducible.
_DECIMALS = 9

Centroids = list[list[float]]


@dataclass(frozen=True)
class _ClusteringResult:
    """A step's input centroids, its cluster means, and the squared error to those centroids."""

    centres: Centroids
    means: Centroids
    cost: float

    @property
    def next_centres(self) -> Centroids:
        return sorted(
            [round(value, _DECIMALS) for value in mean] for mean in self.means
        )


def kmeans(
    points: DataFrame, feature_cols: Sequence[str], k: int, n_init: int = NUM_INITS
) -> DataFrame:
    """Add each point's zero-based ``cluster_id`` and its ``distance`` to the cluster mean.

    Each run iterates until its cost stops decreasing, and the lowest-cost run is selected. No
    cluster is empty; there are fewer than ``k`` only if there are fewer distinct points. ``points``
    is scanned many times, so checkpoint or cache it first.
    """
    initial_centroids = _init_centroids(points, feature_cols, k, n_init)
    if not initial_centroids[0]:
        return points.withColumns({"cluster_id": lit(0), "distance": lit(0.0)})

    active_runs, finished_runs = (
        _run_lloyd_step(points, feature_cols, initial_centroids),
        [],
    )
    while active_runs:
        # Deduplicate runs that have reached the same centroids.
        active_runs = list(
            {json.dumps(run.next_centres): run for run in active_runs}.values()
        )
        updated_runs = _run_lloyd_step(
            points, feature_cols, [run.next_centres for run in active_runs]
        )
        pairs, active_runs = zip(active_runs, updated_runs, strict=True), []
        for run, updated_run in pairs:
            has_improved = (
                updated_run.centres != run.centres and updated_run.cost < run.cost
            )
            if has_improved and len(updated_run.means) == len(run.means):
                active_runs.append(updated_run)
            else:
                finished_runs.append(run)

    best_run = min(
        finished_runs, key=lambda run: (float(f"{run.cost:.9g}"), run.centres)
    )
    assigned_df = points.withColumn(
        "cluster_id",
        _nearest_centroid_index(
            _squared_distances(feature_cols, _centroids_literal([best_run.centres])[0])
        ),
    )
    distance = sqrt(
        _squared_distances(feature_cols, _centroids_literal([best_run.means])[0])[
            col("cluster_id")
        ]
    )
    return assigned_df.withColumn("distance", distance)


def _centroids_literal(runs: list[Centroids]) -> Column:
    return from_json(lit(json.dumps(runs)), "array<array<array<double>>>")


def _squared_distances(feature_cols: Sequence[str], centroids: Column) -> Column:
    """Return the squared distance from a point to each centroid."""
    return transform(
        centroids,
        lambda centroid: sum(
            (col(name) - centroid[i]) ** 2 for i, name in enumerate(feature_cols)
        ),
    )


def _nearest_centroid_index(distances: Column) -> Column:
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _compute_distances_per_run(
    points: DataFrame, feature_cols: Sequence[str], runs: list[Centroids]
) -> DataFrame:
    distances = transform(
        _centroids_literal(runs),
        lambda centroids: _squared_distances(feature_cols, centroids),
    )
    return points.select(
        array(*feature_cols).alias("point"), posexplode(distances).alias("run", "gaps")
    )


def _init_centroids(
    points: DataFrame, feature_cols: Sequence[str], k: int, n_init: int
) -> list[Centroids]:
    """Initialize all runs with k-means++, using weighted sampling that favours distant points."""
    runs: list[Centroids] = [[] for _ in range(n_init)]
    weight = coalesce(array_min("gaps"), lit(1.0))
    for step in range(k):
        uniform_sample = (
            pmod(xxhash64("point", "run", lit(step)), lit(2**52)) + 0.5
        ) / 2**52
        sampling_key = struct(-log(uniform_sample) / weight, "point")
        candidates = _compute_distances_per_run(points, feature_cols, runs).filter(
            weight > 0
        )
        for run, point in (
            candidates.groupBy("run").agg(F.min(sampling_key)["point"]).collect()
        ):
            runs[run].append(point)
    return [sorted(centroids) for centroids in runs]


def _run_lloyd_step(
    points: DataFrame, feature_cols: Sequence[str], runs: list[Centroids]
) -> list[_ClusteringResult]:
    mean = array(*(avg(col("point")[i]) for i in range(len(feature_cols))))
    clusters = (
        _compute_distances_per_run(points, feature_cols, runs)
        .groupBy("run", _nearest_centroid_index(col("gaps")))
        .agg(*alias_columns(mean=mean, cost=F.sum(array_min("gaps"))))
    )
    rows_by_run = (
        list(rows)
        for _, rows in groupby(sorted(clusters.collect()), lambda row: row.run)
    )
    return [
        _ClusteringResult(
            centroids, [row.mean for row in rows], sum(row.cost for row in rows)
        )
        for centroids, rows in zip(runs, rows_by_run, strict=True)
    ]

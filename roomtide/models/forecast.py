"""Forecast each room's next daily mean.

Daily means are noisy, so the previous day's mean is a weak baseline. The model learns how much to
adjust it towards the room's moving averages over several lookback windows. It is a single ridge
regression shared by all rooms, whose normal equations are computed in one aggregation.
"""

import logging
from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lag, row_number, zeroifnull

from roomtide.functions.columns import alias_columns
from roomtide.operators.stats import daily_mean
from roomtide.storage.scratch import eager_checkpoint

log = logging.getLogger(__name__)

# Lookback window sizes and the minimum history for a forecast, both in days with readings.
LOOKBACK_DAYS = (3, 7, 14, 28)
MIN_HISTORY_DAYS = 7
# Regularization strength. Shrinks towards equal weights when there is little training data.
RIDGE_PENALTY = 25.0


@dataclass(frozen=True)
class ForecastResult:
    """Test-period forecasts, fitted weights, and the model and baseline mean absolute errors."""

    rows: DataFrame
    weights: dict[int, float]
    error: float | None
    baseline_error: float | None


def _build_examples(history: DataFrame) -> DataFrame:
    """Build one example per room and day, with features from earlier days only."""
    room_window = Window.partitionBy("location").orderBy("noted_date")
    baseline = lag("avg_temp").over(room_window)
    features = [
        avg("avg_temp").over(room_window.rowsBetween(-n, -1)) - baseline
        for n in LOOKBACK_DAYS
    ]
    examples = daily_mean(history, ["location"]).select(
        "location",
        "noted_date",
        *alias_columns(
            actual="avg_temp",
            baseline=baseline,
            pulls=array(*features),
            n_earlier=row_number().over(room_window) - 1,
        ),
    )
    return examples.filter(col("n_earlier") >= MIN_HISTORY_DAYS).drop("n_earlier")


def _fit(examples: DataFrame) -> np.ndarray:
    n_features = len(LOOKBACK_DAYS)
    features = [col("pulls")[i] for i in range(n_features)]
    terms = [*features, col("actual") - col("baseline")]
    sums = examples.agg(
        *(zeroifnull(F.sum(a * b)) for a in features for b in terms)
    ).first()
    moments = np.array(sums, dtype=float).reshape(n_features, n_features + 1)
    weights = np.linalg.solve(
        moments[:, :-1] + RIDGE_PENALTY * np.eye(n_features),
        moments[:, -1] + RIDGE_PENALTY / n_features,
    )
    # Round away floating-point differences from summation order so reruns are reproducible.
    return weights.round(6)


def forecast_daily_means(
    history: DataFrame, test_from: date, test_to: date
) -> ForecastResult:
    """Train on the days before ``test_from``, then forecast each test day from earlier days."""
    examples = eager_checkpoint(
        _build_examples(history.filter(col("noted_date") <= test_to))
    )
    weights = _fit(examples.filter(col("noted_date") < test_from)).tolist()
    adjustment = sum(weight * col("pulls")[i] for i, weight in enumerate(weights))
    predictions = examples.filter(col("noted_date") >= test_from).select(
        "location",
        "noted_date",
        "actual",
        "baseline",
        *alias_columns(predicted=col("baseline") + adjustment),
    )
    mae_aggs = [
        avg(F.abs(col(name) - col("actual"))) for name in ("predicted", "baseline")
    ]
    mae, baseline_mae = predictions.agg(*mae_aggs).first()
    log.info(
        "mean absolute error of the forecast %s, of the baseline %s", mae, baseline_mae
    )
    return ForecastResult(
        predictions, dict(zip(LOOKBACK_DAYS, weights)), mae, baseline_mae
    )

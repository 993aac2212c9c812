"""Queries that fit models to the readings and return their estimates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roomtide.models.forecast import forecast_daily_means
from roomtide.models.heating_habits import cluster_heating_profiles
from roomtide.models.indoor_flags import classify_flags
from roomtide.models.outdoor_response import fit_outdoor_regression
from roomtide.models.room_effects import compute_adjusted_daily_temps
from roomtide.queries.common import CLEANING_SQL, RUN_DATE
from roomtide.sources.tables import read_table


def room_adjusted_daily_temps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily mean temperatures, adjusted for which rooms reported each day."""
    return compute_adjusted_daily_temps(read_table(spark, data_dir, "reading_history"))


def room_outdoor_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of indoor on outdoor temperature for each room."""
    return fit_outdoor_regression(read_table(spark, data_dir, "sensor_readings"))


ROOM_OUTDOOR_REGRESSION_SQL = f"""{CLEANING_SQL},
medians AS (
    SELECT room_id, median(temp) FILTER (side = 'in') AS y, median(temp) FILTER (side = 'out') AS x
    FROM raw WHERE room_id IS NOT NULL AND noted_day IS NOT NULL AND isfinite(temp)
    GROUP BY room_id, noted_day)
SELECT room_id, count(*) AS n_days, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
FROM medians WHERE x IS NOT NULL AND y IS NOT NULL
GROUP BY room_id HAVING count(*) >= 3 AND count(DISTINCT x) >= 2"""


def room_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group rooms into four clusters by the shape of their daily temperature profile."""
    return cluster_heating_profiles(read_table(spark, data_dir, "sensor_readings"))


def indoor_flag_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the indoor/outdoor flag for unlabelled readings and a labelled holdout set."""
    return classify_flags(read_table(spark, data_dir, "sensor_readings")).rows


def room_temp_forecast(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Forecast each room's daily mean one day ahead, from the start of the month to ``run_date``."""
    history = read_table(spark, data_dir, "reading_history")
    return forecast_daily_means(history, run_date.replace(day=1), run_date).rows

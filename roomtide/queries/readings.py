"""Queries over the raw ``sensor_readings`` table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roomtide.analytics import arrivals, probes, timelines, trimming
from roomtide.functions.dates import end_of_day
from roomtide.queries.common import (
    BOUNDS_SQL,
    CLEANING_SQL,
    LOADED_AT,
    RUN_DATE,
    SORTED_TEMPS_SQL,
    quantile_sql,
    parsed_readings_sql,
)
from roomtide.sources.tables import read_table

LAST_REFRESH = date(2024, 1, 24)


def hottest_coldest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five hottest and five coldest days indoors, excluding outliers."""
    return trimming.find_extreme_indoor_days(
        read_table(spark, data_dir, "sensor_readings")
    )


HOTTEST_COLDEST_DAYS_SQL = (
    f"{CLEANING_SQL} SELECT kind, day_rank, noted_date, avg_temp FROM ranked"
)


def parse_reading_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each reading's day-first time to a timestamp, date and ISO string; null if invalid."""
    return timelines.reading_times(read_table(spark, data_dir, "sensor_readings"))


PARSE_READING_TIMES_SQL = f"""{CLEANING_SQL}
SELECT id, noted_date, noted_at, noted_day, noted_day::VARCHAR AS day_text FROM raw"""


def exact_temp_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact temperature percentiles for indoor, outdoor and all readings."""
    return trimming.compute_percentiles_by_side(
        read_table(spark, data_dir, "sensor_readings")
    )


EXACT_TEMP_QUANTILES_SQL = f"""{CLEANING_SQL},
sides AS (
    SELECT side, temp FROM raw WHERE side IN ('in', 'out') UNION ALL SELECT 'all', temp FROM raw)
SELECT side, pct, len(temps) AS n_values, {quantile_sql("pct")} AS temp
FROM (SELECT side, {SORTED_TEMPS_SQL} FROM sides WHERE isfinite(temp) GROUP BY side),
    unnest([0, 1, 5, 25, 50, 75, 95, 99, 100]) AS percents(pct)"""


def trimmed_out_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the indoor outliers removed by percentile trimming, with the bound each violates."""
    return trimming.find_trimmed_outliers(
        read_table(spark, data_dir, "sensor_readings")
    )


TRIMMED_OUT_READINGS_SQL = f"""{CLEANING_SQL}
SELECT id, room_id, noted_date, temp,
    if(temp < low, 'low', 'high') AS side, if(temp < low, low, high) AS bound
FROM indoor, bounds WHERE temp NOT BETWEEN low AND high"""


def room_percentile_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim each room by its own percentiles and compare retained counts with the global trim."""
    return trimming.trim_per_room(read_table(spark, data_dir, "sensor_readings"))


ROOM_PERCENTILE_TRIM_SQL = f"""{CLEANING_SQL},
rooms AS (
    SELECT room_id, {quantile_sql(5)} AS p5, {quantile_sql(95)} AS p95, unnest(temps) AS temp
    FROM (SELECT room_id, {SORTED_TEMPS_SQL} FROM indoor GROUP BY room_id))
SELECT room_id, count(*) AS n_readings, p5, p95,
    count(*) FILTER (temp BETWEEN p5 AND p95) AS n_kept,
    avg(temp) FILTER (temp BETWEEN p5 AND p95) AS avg_temp,
    count(*) FILTER (temp BETWEEN low AND high) AS n_kept_global
FROM rooms, bounds GROUP BY room_id, p5, p95"""


def daily_mean_temps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily indoor mean before and after trimming, and the daily outdoor mean."""
    return trimming.compute_daily_means(read_table(spark, data_dir, "sensor_readings"))


DAILY_MEAN_TEMPS_SQL = f"""{CLEANING_SQL}
SELECT noted_day AS noted_date,
    count(*) FILTER (side = 'in') AS n_indoor,
    count(*) FILTER (side = 'in' AND temp BETWEEN low AND high) AS n_kept,
    count(*) FILTER (side = 'out') AS n_outdoor,
    avg(temp) FILTER (side = 'in') AS avg_indoor,
    avg(temp) FILTER (side = 'in' AND temp BETWEEN low AND high) AS avg_kept,
    avg(temp) FILTER (side = 'out') AS avg_outdoor
FROM raw, bounds
WHERE isfinite(temp) AND side IN ('in', 'out') AND noted_day IS NOT NULL
GROUP BY noted_day"""


def room_cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per room, the readings dropped at each cleaning step and those retained."""
    return trimming.compute_cleaning_funnel(
        read_table(spark, data_dir, "sensor_readings")
    )


ROOM_CLEANING_FUNNEL_SQL = f"""{CLEANING_SQL}
SELECT room_id, count(*) AS n_rows,
    count(*) FILTER (side = 'out') AS n_outdoor,
    count(*) FILTER (side IS NULL OR side NOT IN ('in', 'out')) AS n_bad_flag,
    count(*) FILTER (side = 'in' AND isfinite(temp) IS NOT TRUE) AS n_no_temp,
    count(*) FILTER (side = 'in' AND isfinite(temp) AND temp < low) AS n_low,
    count(*) FILTER (side = 'in' AND isfinite(temp) AND temp > high) AS n_high,
    count(*) FILTER (side = 'in' AND temp BETWEEN low AND high AND noted_at IS NULL)
        AS n_kept_undated,
    count(noted_at) FILTER (side = 'in' AND temp BETWEEN low AND high) AS n_kept_dated
FROM raw, bounds GROUP BY room_id"""


def refresh_change_set(
    spark: SparkSession, data_dir: str, last_refresh: date = LAST_REFRESH
) -> DataFrame:
    """Return a full refresh's changes: new readings and old ones affected by updated bounds."""
    return trimming.detect_refresh_changes(
        read_table(spark, data_dir, "sensor_readings"), last_refresh
    )


REFRESH_CHANGE_SET_SQL = f"""{CLEANING_SQL},
earlier AS (
    SELECT {BOUNDS_SQL}
    FROM (SELECT {SORTED_TEMPS_SQL} FROM indoor WHERE landed_at < DATE '{LAST_REFRESH}')),
checked AS (
    SELECT indoor.*, landed_at < DATE '{LAST_REFRESH}' AS was_there,
        was_there AND temp BETWEEN earlier.low AND earlier.high AS was_kept,
        temp BETWEEN bounds.low AND bounds.high AS is_kept
    FROM indoor, earlier, bounds)
SELECT id, room_id, noted_date, temp, landed_at,
    CASE WHEN was_kept THEN 'dropped' WHEN was_there THEN 'admitted' ELSE 'new' END AS change_kind
FROM checked WHERE was_kept <> is_kept"""


def indoor_outdoor_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each indoor reading to its room's latest outdoor reading in the preceding hour."""
    return timelines.with_outdoor_temp(read_table(spark, data_dir, "sensor_readings"))


INDOOR_OUTDOOR_ASOF_SQL = f"""{CLEANING_SQL},
outdoor AS (
    SELECT room_id, noted_at, avg(temp) AS temp
    FROM raw WHERE side = 'out' AND isfinite(temp) AND noted_at IS NOT NULL GROUP BY ALL)
SELECT i.id, i.room_id, i.noted_at, i.temp,
    if(o.noted_at >= i.noted_at - INTERVAL 60 MINUTE, o.noted_at, NULL) AS outdoor_at,
    if(outdoor_at IS NULL, NULL, o.temp) AS outdoor_temp
FROM (SELECT * FROM indoor WHERE room_id IS NOT NULL AND noted_at IS NOT NULL) i
ASOF LEFT JOIN outdoor o ON i.room_id = o.room_id AND i.noted_at >= o.noted_at"""


def room_outages(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Find gaps of more than a day in each room's readings."""
    return timelines.detect_outages(
        read_table(spark, data_dir, "sensor_readings"), end_of_day(run_date)
    )


ROOM_OUTAGES_SQL = f"""{CLEANING_SQL}
SELECT room_id, noted_at AS silent_from,
    lead(noted_at) OVER (PARTITION BY room_id ORDER BY noted_at) AS silent_to,
    date_diff('minute', noted_at, coalesce(silent_to, TIMESTAMP '{LOADED_AT}')) AS gap_minutes
FROM raw WHERE room_id IS NOT NULL AND noted_at <= landed_at
QUALIFY gap_minutes > 1440"""


def room_sigma_clip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply sigma clipping to each room's indoor temperatures to remove outliers."""
    return trimming.sigma_clip_per_room(read_table(spark, data_dir, "sensor_readings"))


def approx_percentile_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim indoor readings by approximate percentiles, which take one pass instead of several."""
    return trimming.approximate_trim(read_table(spark, data_dir, "sensor_readings"))


def approx_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct readings and rooms per arrival month, to monitor redelivery."""
    return arrivals.estimate_distinct_arrivals(
        read_table(spark, data_dir, "sensor_readings")
    )


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the arrival lag distribution in days, to size the daily report's lookback window."""
    return arrivals.compute_arrival_lag_distribution(
        read_table(spark, data_dir, "sensor_readings")
    )


DELIVERY_LATENESS_SQL = f"""{CLEANING_SQL}
SELECT month_start, days_late, count(*) AS n_readings, share_covered
FROM (
    SELECT date_trunc('month', landed_at)::DATE AS month_start,
        (landed_at::DATE - noted_day)::INTEGER AS days_late,
        cume_dist() OVER (PARTITION BY month_start ORDER BY days_late) AS share_covered
    FROM raw WHERE noted_at <= landed_at)
GROUP BY ALL"""


def conflicting_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings redelivered with a different temperature; the daily job counts both."""
    return arrivals.find_conflicting_readings(
        read_table(spark, data_dir, "sensor_readings")
    )


CONFLICTING_RESENDS_SQL = """
SELECT id, count(*) AS n_deliveries, min(temp) AS min_temp, max(temp) AS max_temp,
    min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM sensor_readings WHERE id IS NOT NULL AND isfinite(temp)
GROUP BY id HAVING count(DISTINCT temp) > 1"""


def room_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map room name variants, which split a room's aggregates, to their canonical name."""
    return arrivals.find_room_name_variants(
        read_table(spark, data_dir, "sensor_readings")
    )


ROOM_NAME_VARIANTS_SQL = """
SELECT room_id,
    first(room_id) OVER (PARTITION BY lower(trim(room_id, ' ')) ORDER BY count(*) DESC, room_id)
        AS usual_name,
    count(*) AS n_rows
FROM sensor_readings WHERE room_id IS NOT NULL
GROUP BY room_id QUALIFY room_id <> usual_name"""


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three hours or more in which a room's probe reports a constant value."""
    return probes.detect_stuck_runs(read_table(spark, data_dir, "probe_logs"))


STUCK_SENSOR_RUNS_SQL = f"""
WITH raw AS ({parsed_readings_sql("probe_logs")}),
times AS (
    SELECT room_id, side, noted_at, count(*) AS n,
        if(min(temp) = max(temp), min(temp), NULL) AS temp
    FROM raw
    WHERE room_id IS NOT NULL AND noted_at IS NOT NULL AND isfinite(temp) AND side IN ('in', 'out')
    GROUP BY room_id, side, noted_at),
marked AS (
    SELECT *,
        temp = lag(temp) OVER w AND noted_at <= lag(noted_at) OVER w + INTERVAL 1 HOUR AS goes_on
    FROM times WINDOW w AS (PARTITION BY room_id, side ORDER BY noted_at)),
runs AS (
    SELECT *,
        count_if(goes_on IS NOT TRUE) OVER (PARTITION BY room_id, side ORDER BY noted_at) AS run
    FROM marked)
SELECT room_id, side, min(noted_at) AS started_at, max(noted_at) AS ended_at,
    date_diff('minute', started_at, ended_at) AS duration_minutes, min(temp) AS temp,
    count(*) AS n_times, sum(n)::BIGINT AS n_readings
FROM runs GROUP BY room_id, side, run HAVING duration_minutes >= 180"""

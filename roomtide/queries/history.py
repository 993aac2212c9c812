"""Reports and analyses of the ``reading_history`` table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roomtide.analytics import history, rooms
from roomtide.operators.filters import RECENT_DAYS
from roomtide.plans.quantile_summaries import (
    estimate_monthly_quantiles,
    store_daily_sketches,
)
from roomtide.plans.reports import (
    REPORT_COLUMNS,
    history_report,
    recent_report,
    report_table,
)
from roomtide.queries.common import (
    RECENT_FROM,
    ROOM_DAYS_SQL,
    RUN_DATE,
    SUMMARY_SQL,
    ranking_sql,
)
from roomtide.sources.tables import read_table, table_path, scan_table
from roomtide.storage.warehouse import Warehouse

_REPORT_SQL = f"""
SELECT row_number() OVER (ORDER BY noted_date DESC NULLS FIRST, device_id, id)::INTEGER
    AS preview_rank, device_id, temp, noted_date, location, out_in, loaded_at, summary.*
FROM covered, (SELECT {SUMMARY_SQL} FROM covered) AS summary
QUALIFY preview_rank <= 5"""


def _read_report_input(spark: SparkSession, data_dir: str) -> DataFrame | None:
    return scan_table(
        spark, table_path(data_dir, "reading_history"), [*REPORT_COLUMNS.names, "id"]
    )


def full_history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest stored readings, each with summary metrics for the full history."""
    return report_table(spark, history_report(_read_report_input(spark, data_dir)))


FULL_HISTORY_REPORT_SQL = f"WITH covered AS (FROM reading_history) {_REPORT_SQL}"


def recent_readings_report(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    days: int = RECENT_DAYS,
) -> DataFrame:
    """Build the history report for readings dated ``days`` days before ``run_date`` or later."""
    return report_table(
        spark, recent_report(_read_report_input(spark, data_dir), days, run_date)
    )


RECENT_READINGS_REPORT_SQL = f"""
WITH covered AS (FROM reading_history WHERE noted_date >= DATE '{RECENT_FROM}') {_REPORT_SQL}"""


def history_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the report metrics by room and month, with subtotals and a grand total."""
    return history.rollup(read_table(spark, data_dir, "reading_history"))


HISTORY_ROLLUP_SQL = f"""
SELECT ['location_month', 'location', 'month', 'total'][grouping(location, month_start) + 1]
    AS grain, location, month_start, {SUMMARY_SQL}
FROM (SELECT *, date_trunc('month', noted_date)::DATE AS month_start FROM reading_history)
GROUP BY CUBE (location, month_start) HAVING count(*) > 0"""


def monthly_report_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the full-history metrics as of each month end."""
    return history.build_monthly_reports(read_table(spark, data_dir, "reading_history"))


MONTHLY_REPORT_BACKFILL_SQL = f"""
WITH months AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(loaded_at)), max(loaded_at), INTERVAL 1 MONTH))::DATE AS month_start
    FROM reading_history)
SELECT month_start, {SUMMARY_SQL}
FROM months JOIN reading_history ON loaded_at < month_start + INTERVAL 1 MONTH
GROUP BY month_start"""


def recent_report_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the seven-day metrics for each past run date, using only rows loaded by then."""
    return history.build_daily_recent_reports(
        read_table(spark, data_dir, "reading_history")
    )


RECENT_REPORT_BACKFILL_SQL = f"""
WITH runs AS (
    SELECT unnest(generate_series(
        date_trunc('day', min(loaded_at)), max(loaded_at), INTERVAL 1 DAY))::DATE AS run_date
    FROM reading_history)
SELECT run_date, {SUMMARY_SQL}
FROM runs JOIN reading_history ON loaded_at::DATE <= run_date AND noted_date >= run_date - 7
GROUP BY run_date"""


def late_readings_missed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the late-arriving or undated readings missed by every daily seven-day extract."""
    return history.find_unextracted_readings(
        read_table(spark, data_dir, "reading_history")
    )


LATE_READINGS_MISSED_SQL = """
SELECT id, device_id, location, noted_date, loaded_at,
    (loaded_at::DATE - noted_date)::INTEGER AS days_late,
    if(noted_date IS NULL, 'undated', 'late') AS reason
FROM reading_history WHERE noted_date IS NULL OR days_late > 7"""


def room_extreme_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five hottest and five coldest days per room."""
    return rooms.find_extreme_days_per_room(
        read_table(spark, data_dir, "reading_history")
    )


ROOM_EXTREME_DAYS_SQL = f"""{ROOM_DAYS_SQL}
SELECT location, kind, day_rank, noted_date, avg_temp, n_readings
FROM ({ranking_sql("room_days", "location")})"""


def room_daily_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily time series per room, interpolating gaps of up to a week."""
    return rooms.fill_daily_gaps(read_table(spark, data_dir, "reading_history"))


ROOM_DAILY_GAP_FILL_SQL = f"""{ROOM_DAYS_SQL},
gaps AS (
    SELECT *, lead(noted_date) OVER w - noted_date AS span, lead(avg_temp) OVER w AS next_temp
    FROM room_days WINDOW w AS (PARTITION BY location ORDER BY noted_date))
SELECT *, false AS filled FROM room_days
UNION ALL
SELECT location, noted_date + step::INTEGER,
    avg_temp + (next_temp - avg_temp) * step / span, 0, true
FROM gaps, range(1, 8) AS steps(step) WHERE span <= 8 AND step < span"""


def room_rolling_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling report metrics per room over each day and the preceding seven days."""
    return rooms.compute_rolling_metrics(read_table(spark, data_dir, "reading_history"))


ROOM_ROLLING_WEEK_SQL = f"""{ROOM_DAYS_SQL}
SELECT d.location, d.noted_date, count(*) AS n_rows, avg(temp) AS avg_temp,
    min(temp) AS min_temp, max(temp) AS max_temp, count(DISTINCT u.noted_date) AS n_days
FROM room_days d JOIN usable u
    ON u.location = d.location AND u.noted_date BETWEEN d.noted_date - 7 AND d.noted_date
GROUP BY d.location, d.noted_date"""


def room_warm_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each room's runs of consecutive days with a mean of at least 24 degrees."""
    return rooms.find_warm_spells(read_table(spark, data_dir, "reading_history"))


ROOM_WARM_SPELLS_SQL = f"""{ROOM_DAYS_SQL},
warm AS (
    SELECT *, lag(noted_date) OVER (PARTITION BY location ORDER BY noted_date)
        IS DISTINCT FROM noted_date - 1 AS starts_spell
    FROM room_days WHERE avg_temp >= 24),
spells AS (
    SELECT *, count_if(starts_spell) OVER (PARTITION BY location ORDER BY noted_date) AS spell
    FROM warm)
SELECT location, min(noted_date) AS first_day, max(noted_date) AS last_day, count(*) AS n_days,
    max(avg_temp) AS peak_temp,
    first(noted_date ORDER BY round(avg_temp, 9) DESC, noted_date) AS peak_day
FROM spells GROUP BY location, spell"""


def approx_monthly_quantiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store one quantile sketch per day and estimate monthly percentiles from the sketches alone."""
    warehouse = Warehouse(spark, output_dir)
    store_daily_sketches(read_table(spark, data_dir, "reading_history"), warehouse)
    return estimate_monthly_quantiles(warehouse)

"""Default dates and shared SQL fragments for the built-in queries."""

from datetime import date

from roomtide.functions.dates import days_before, end_of_day
from roomtide.operators.filters import RECENT_DAYS

# A fixed run date makes results reproducible. Queries that depend on it also take a ``run_date``.
RUN_DATE = date(2024, 1, 30)
LOADED_AT = end_of_day(RUN_DATE)
RECENT_FROM = days_before(RECENT_DAYS, RUN_DATE)


def quantile_sql(percent: int | str) -> str:
    """Build SQL for an interpolated percentile of a sorted list named ``temps``."""
    scaled_index = f"(len(temps) - 1) * {percent}"
    lower = f"temps[{scaled_index} // 100 + 1]"
    upper = f"temps[({scaled_index} + 99) // 100 + 1]"
    return f"{lower} + ({upper} - {lower}) * ({scaled_index} % 100 / 100)"


def ranking_sql(daily_table: str, keys: str = "") -> str:
    """Build SQL for the five hottest and coldest rows of ``daily_table``, per ``keys`` if given."""
    return f"""
    SELECT *, row_number() OVER (
        PARTITION BY {keys + ", " if keys else ""}kind
        ORDER BY sign * round(avg_temp, 9), noted_date)::INTEGER AS day_rank
    FROM {daily_table}, (VALUES ('hottest', -1), ('coldest', 1)) AS kinds(kind, sign)
    QUALIFY day_rank <= 5"""


def parsed_readings_sql(table: str) -> str:
    """Build SQL that adds ``side``, ``noted_at`` and ``noted_day`` to a table of raw readings."""
    return rf"""
    SELECT *, translate(out_in, 'INOUT', 'inout') AS side,
        CASE WHEN regexp_full_match(noted_date, '\d\d?-\d\d?-\d{{4}} ([01]?\d|2[0-3]):[0-5]?\d')
              AND NOT contains(noted_date, '-0000 ')
             THEN try_strptime(noted_date, '%d-%m-%Y %H:%M') END AS noted_at,
        noted_at::DATE AS noted_day
    FROM {table}"""


BOUNDS_SQL = f"{quantile_sql(5)} AS low, {quantile_sql(95)} AS high"
SORTED_TEMPS_SQL = "list(temp ORDER BY temp) AS temps"

FIGURES_SQL = """count(*) AS n_rows,
    avg(temp) FILTER (isfinite(temp)) AS avg_temp,
    min(temp) FILTER (isfinite(temp)) AS min_temp,
    max(temp) FILTER (isfinite(temp)) AS max_temp"""
SUMMARY_SQL = f"{FIGURES_SQL}, count(DISTINCT noted_date) AS n_days"

FITS_SQL = """coalesce(length(rtrim(id, ' ')), 0) <= 100
    AND coalesce(length(rtrim(room_id, ' ')), 0) <= 255"""
AS_STORED_SQL = """left(id, 100) AS device_id, temp, noted_day AS noted_date,
    left(room_id, 255) AS location, out_in"""

# CTEs for the stages of the daily sensor job.
CLEANING_SQL = f"""
WITH raw AS ({parsed_readings_sql("sensor_readings")}),
indoor AS (SELECT * FROM raw WHERE side = 'in' AND isfinite(temp)),
bounds AS (SELECT {BOUNDS_SQL} FROM (SELECT {SORTED_TEMPS_SQL} FROM indoor)),
kept AS (SELECT indoor.* FROM indoor, bounds WHERE temp BETWEEN low AND high),
clean AS (SELECT {AS_STORED_SQL} FROM kept WHERE {FITS_SQL}),
days AS (
    SELECT noted_day AS noted_date, avg(temp) AS avg_temp
    FROM kept WHERE noted_day IS NOT NULL GROUP BY noted_day),
ranked AS ({ranking_sql("days")})"""

# CTEs for the valid stored readings and their mean per room and day.
ROOM_DAYS_SQL = """
WITH usable AS (
    SELECT * FROM reading_history
    WHERE location IS NOT NULL AND noted_date IS NOT NULL AND isfinite(temp)),
room_days AS (
    SELECT location, noted_date, avg(temp) AS avg_temp, count(*) AS n_readings
    FROM usable GROUP BY ALL)"""

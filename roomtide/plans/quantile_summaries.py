"""Store compact, mergeable sketches of daily temperatures and estimate quantiles from them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, trunc

from roomtide.functions.columns import make_struct
from roomtide.operators.sketches import (
    merge_quantile_sketches,
    build_quantile_sketches,
    quantile_from_sketch,
)
from roomtide.schemas import BIGINT, BINARY, DATE, columns
from roomtide.storage.tables import Table
from roomtide.storage.warehouse import Warehouse

DAILY_SKETCHES = Table(
    "daily_temp_sketches", columns(noted_date=DATE, n_values=BIGINT, sketch=BINARY)
)
# A sketch of this size takes about 20 kB and has a rank error below 0.5%.
SKETCH_SIZE = 800


def store_daily_sketches(history: DataFrame, warehouse: Warehouse) -> None:
    """Rebuild ``daily_temp_sketches`` with one quantile sketch per day."""
    readings = history.filter(col("noted_date").isNotNull())
    warehouse[DAILY_SKETCHES].replace(
        build_quantile_sketches(readings, "temp", SKETCH_SIZE, ["noted_date"])
    )


def estimate_monthly_quantiles(
    warehouse: Warehouse, percentiles: Sequence[int] = (5, 50, 95)
) -> DataFrame:
    """Estimate monthly percentiles using only the stored daily sketches."""
    month_start = trunc("noted_date", "month")
    daily_sketches = (
        warehouse[DAILY_SKETCHES].read().withColumn("month_start", month_start)
    )
    estimates = [
        make_struct(pct=lit(pct), temp=quantile_from_sketch(pct / 100))
        for pct in percentiles
    ]
    return (
        merge_quantile_sketches(daily_sketches, SKETCH_SIZE, ["month_start"])
        .select("month_start", "n_values", inline(array(*estimates)))
        .select("month_start", "pct", "n_values", "temp")
    )

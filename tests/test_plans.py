"""Tests for the physical plan properties that jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from roomtide.operators.lookups import lookup_join, measured, salted_join
from roomtide.operators.shaping import repartition_small_input
from roomtide.queries.catalog import QUERIES
from roomtide.session import temporary_settings
from tests.support import get_final_plan

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(spark, sample_dir):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield lambda name: get_final_plan(QUERIES[name](spark, sample_dir))


def test_outlier_filter_is_pushed_down_to_scan(plan_of):
    plan = plan_of("hottest_coldest_days")
    (pushed_filters,) = re.findall(r"PushedFilters: (.*), ReadSchema", plan)
    assert "In(out_in" in pushed_filters and "GreaterThanOrEqual(temp" in pushed_filters
    assert "ReadSchema: struct<noted_date:string,temp:double,out_in:string>" in plan
    assert "Join" not in plan and plan.count("regexp_replace") == 1


def test_recent_report_pushes_down_date_filter_and_avoids_global_sort(plan_of):
    plan = plan_of("recent_readings_report")
    assert "GreaterThanOrEqual(noted_date,2024-01-23)" in plan
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    "name", ["history_rollup", "room_extreme_days", "room_name_variants"]
)
def test_query_branches_share_one_scan(plan_of, name):
    assert plan_of(name).count("FileScan") == 1


@pytest.mark.parametrize("name", ["room_extreme_days", "favourite_foods_by_species"])
def test_ranking_applies_partial_window_group_limit_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(name))


@pytest.mark.parametrize(
    "name",
    ["pet_document_validation", "json_element_fields", "guarded_payload_reports"],
)
def test_json_is_parsed_once_and_only_jvm_failures_fall_back_to_python(plan_of, name):
    plan = plan_of(name)
    (udf_call,) = re.findall(r"EvalPython \[(.*)", plan)
    assert plan.count("parseJson") == 1 and "CASE WHEN isnull(_first_try" in udf_call


@pytest.mark.parametrize(
    "name",
    ["readings_schema_quarantine", "sensor_csv_file_audit", "assign_reading_ids"],
)
def test_results_are_read_from_staged_parquet_without_reparsing(plan_of, name):
    plan = plan_of(name)
    assert "/stored-" in plan and not re.search(
        r"sensor_\w+\.parquet|ExistingRDD", plan
    )


@pytest.mark.parametrize("name", ["maker_nutrition_summary", "food_cast_failures"])
def test_xml_is_parsed_in_single_arrow_udf_pass(plan_of, name):
    plan = plan_of(name)
    assert plan.count("ArrowEvalPython") == 1 and "BatchEvalPython" not in plan


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame (a third of rows share a key) and a lookup grouped by the join key."""
    join_key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 500).alias("key")
    skewed_df = spark.range(0, 60_000, numPartitions=12).select("id", join_key)
    return skewed_df, spark.range(1000).groupBy((col("id") % 500).alias("key")).count()


def get_largest_partition_share(joined_df):
    partition_sizes = (
        joined_df.groupBy(spark_partition_id())
        .agg(count("count"), F.max("id"))
        .collect()
    )
    return max(size for _, size, _ in partition_sizes) / sum(
        size for _, size, _ in partition_sizes
    )


def test_aqe_splits_skewed_partition_in_lookup_join(spark, lopsided):
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, NO_BROADCAST_CONF | skew_join_conf):
        assert get_largest_partition_share(lookup_join(*lopsided, ["key"])) < 0.15


def test_salted_join_splits_hot_key_without_aqe(spark, lopsided):
    no_aqe_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.enabled": "false",
    }
    with temporary_settings(spark, NO_BROADCAST_CONF | no_aqe_conf):
        assert (
            get_largest_partition_share(salted_join(*lopsided, ["key"], ["id"])) < 0.15
        )


def test_lookup_is_broadcast_only_within_size_limit(spark):
    df = spark.range(10)
    lookup_df = spark.range(10).withColumn("text", lit("x" * 100))
    with temporary_settings(spark, NO_BROADCAST_CONF):
        assert "Broadcast" in get_final_plan(
            df.join(measured(lookup_df, max_bytes=2000), "id")
        )
        assert "Broadcast" not in get_final_plan(
            df.join(measured(lookup_df, max_bytes=1000), "id")
        )
    assert measured(lookup_df.filter("id < 0")) is None


def test_only_small_inputs_are_repartitioned_to_default_parallelism(spark):
    small_df = spark.range(0, 10**5, numPartitions=1)
    large_df = spark.range(10**12)
    parallelism = spark.sparkContext.defaultParallelism
    assert (
        repartition_small_input(small_df, "id", bytes_per_task=8).rdd.getNumPartitions()
        == parallelism
    )
    assert repartition_small_input(large_df, "id") is large_df

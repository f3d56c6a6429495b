"""Test query plans and execution behavior that affect cluster performance but not query results."""

import re

import pytest
from pyspark.sql import functions as F

from reelmart import desk, quality, reports, warehouse
from reelmart.operators.lookups import skew_aware_join, with_group_totals
from reelmart.quality.check_sql import BLOCKED_RENTALS
from reelmart.session import run_concurrently
from tests.support.plans import get_physical_plan, plans_of_writes
from tests.support.tables import assert_matches_sql


@pytest.fixture
def hot_rows(spark, configure):
    """Return a DataFrame with a third of its rows on one key; disable auto-broadcast and forced skew optimization."""
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        }
    )
    return spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )


def get_executed_plan(df):
    df.collect()
    return get_physical_plan(df)


def test_with_group_totals_splits_skewed_partition(hot_rows):
    joined_df = with_group_totals(hot_rows, ["key"], F.min("value").alias("lowest"))
    assert "skew=true" in get_executed_plan(
        joined_df.agg(F.count_if(F.col("value") == F.col("lowest")))
    )


def test_skew_aware_join_splits_skewed_partition_before_grouping_by_join_key(
    spark, hot_rows
):
    lookup_df = spark.range(60_000).selectExpr("id AS key", "id % 7 AS weight")
    totals_df = (
        skew_aware_join(hot_rows, lookup_df, ["key"])
        .groupBy("key")
        .agg(F.max_by("weight", "value").alias("weight"))
    )
    assert "skew=true" in get_executed_plan(totals_df.agg(F.sum("weight")))


def test_overlapping_rentals_match_sql_when_item_exceeds_max_window_rows(
    spark, awkward, many_partitions
):
    assert_matches_sql(
        quality.overlapping_rentals(spark, awkward, max_window_rows=20),
        awkward,
        BLOCKED_RENTALS,
    )


def test_sales_report_uses_predicate_pushdown_and_column_pruning(
    spark, sample, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_physical_plan(reports.sales_by_day(spark, sample))
    assert re.search(r"PushedFilters: \[[^\]]*IsNotNull\(return_date\)", plan)
    assert "ReadSchema: struct<rental_id:bigint,amount:decimal(5,2)>" in plan
    assert "ReadSchema: struct<film_id:bigint>" in plan
    assert "partial_sum" in plan


def get_downstream_shuffle_keys(plan: str, table: str) -> list[str]:
    """Return the partitioning keys of each hash shuffle downstream of the table's first scan, in execution order."""
    lines = plan.splitlines()
    scan_index = next(
        index for index, line in enumerate(lines) if f"/{table}.parquet" in line
    )
    keys, depth = [], len(lines[scan_index])
    for line in lines[scan_index::-1]:
        if (indent := len(line) - len(line.lstrip(" :+-"))) < depth:
            depth = indent
            keys += re.findall(
                r"Exchange hashpartitioning\((.*), \d+\)", re.sub(r"#\d+L?", "", line)
            )
    return keys


def test_payment_joins_have_no_redundant_shuffles(spark, shop, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )
    report_plan = get_physical_plan(reports.sales_by_day(spark, shop))
    assert get_downstream_shuffle_keys(report_plan, "payment") == [
        "rental_id",
        "inventory_id",
        "month, return_day",
    ]
    with plans_of_writes() as write_plans:
        warehouse.snowflake_fact(spark, shop)
    assert get_downstream_shuffle_keys(write_plans[-1], "payment") == [
        "rental_id, amount",
        "rental_id",
        "inventory_id",
    ]


def test_customer_name_filter_is_pushed_down_to_scan(spark, sample):
    assert "EqualTo(first_name,Maruel)" in get_physical_plan(
        desk.find_customers_by_name(spark, sample)
    )


def test_rankings_apply_window_group_limit_before_shuffle(spark, sample):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial",
        get_physical_plan(reports.top_actors_by_year(spark, sample)),
    )


def test_concurrent_steps_inherit_caller_scheduler_pool(spark):
    sc = spark.sparkContext
    pool_property = "spark.scheduler.pool"
    sc.setLocalProperty(pool_property, "nightly")
    try:
        assert run_concurrently(
            spark, lambda: sc.getLocalProperty(pool_property), lambda: 2
        ) == ["nightly", 2]
    finally:
        sc.setLocalProperty(pool_property, None)

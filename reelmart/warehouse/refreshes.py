"""Incremental refreshes that keep growing tables up to date between validated loads.

A refresh can backfill history in stages: one run for each of ``cutoffs``, which reads only the source
rows written before that cutoff, and a final run that reads everything. By default there is only the final run.
Refreshes are append-only and idempotent.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.money import sum_amounts, sum_totals
from reelmart.functions.timestamps import TimestampLike
from reelmart.sources.operational import Source
from reelmart.warehouse.increments import refresh_sales
from reelmart.warehouse.layouts import LAYOUTS, SNOWFLAKE, STAR
from reelmart.warehouse.tables import Warehouse, open_warehouse

SALES_TABLES = ("dim_time", "fact_rental")


def load_dim_time(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cutoffs: Sequence[TimestampLike] = (),
    layout: str = "snowflake",
) -> DataFrame:
    """Refresh the time dimension: one row per returned rental, with its return date split into date parts."""
    source, warehouse = open_warehouse(
        spark, source_dir, warehouse_dir, LAYOUTS[layout]
    )
    _refresh_by_cutoffs(source, warehouse, cutoffs, "dim_time")
    return warehouse.read("dim_time")


def refresh_snowflake(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cutoffs: Sequence[TimestampLike] = (),
) -> DataFrame:
    """Refresh the per-payment fact table. A sale is inserted by the first run that sees its payment and return."""
    source, warehouse = open_warehouse(spark, source_dir, warehouse_dir, SNOWFLAKE)
    for cutoff in (*cutoffs, None):
        refresh_sales(source, warehouse, cutoff)
    return warehouse.read("fact_rental", with_run=True)


def refresh_star(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cutoffs: Sequence[TimestampLike] = (),
) -> DataFrame:
    """Refresh the per-rental fact table. A rental keeps the amount it was first loaded with."""
    source, warehouse = open_warehouse(spark, source_dir, warehouse_dir, STAR)
    for cutoff in (*cutoffs, None):
        refresh_sales(source, warehouse, cutoff)
    return warehouse.read("fact_rental", with_run=True)


def extend_actor_bridge(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cutoffs: Sequence[TimestampLike] = (),
) -> DataFrame:
    """Append new credits to the star actor bridge, continuing from the highest stored surrogate key."""
    source, warehouse = open_warehouse(spark, source_dir, warehouse_dir, STAR)
    _refresh_by_cutoffs(source, warehouse, cutoffs, "bridge_actor")
    return warehouse.read("bridge_actor", with_run=True).drop("first_name", "last_name")


def resume_load(spark: SparkSession, source_dir: str, warehouse_dir: str) -> DataFrame:
    """Resume an interrupted snowflake refresh and return monthly control totals."""
    source, warehouse = open_warehouse(spark, source_dir, warehouse_dir, SNOWFLAKE)
    warehouse.refresh(source, *SALES_TABLES)
    return monthly_control_totals(warehouse)


def monthly_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return time dimension row counts, fact row counts and revenue per month, for reconciling two loads."""
    grouped_facts = warehouse.read("fact_rental").groupBy("time_id")
    rental_totals = grouped_facts.agg(
        F.count("*").alias("facts"), sum_amounts("amount").alias("total")
    )
    return (
        warehouse.read("dim_time")
        .join(rental_totals, "time_id", "left")
        .groupBy("year", "month")
        .agg(
            F.count("*").alias("time_rows"),
            F.coalesce(F.sum("facts"), F.lit(0)).alias("fact_rows"),
            sum_totals("total").alias("amount_total"),
        )
    )


def _refresh_by_cutoffs(
    source: Source, warehouse: Warehouse, cutoffs: Sequence[TimestampLike], name: str
) -> None:
    for cutoff in (*cutoffs, None):
        warehouse.refresh(source.before(cutoff), name)

"""Validated loads of an entire warehouse, or of one table and its parents.

Each job appends the rows missing from the warehouse in ``warehouse_dir`` and quarantines those that violate a
constraint, so it is safe to rerun. Without ``warehouse_dir`` it creates a new warehouse in the shared
directory. A string *fits* its column if only trailing spaces exceed the length limit.
"""

from pyspark.sql import DataFrame, SparkSession

from reelmart.reports.sales import stored_sales_by_day
from reelmart.sources.literals import create_literal_df
from reelmart.warehouse.layouts import LAYOUTS, SNOWFLAKE, STAR, Layout
from reelmart.warehouse.tables import open_warehouse


def load_snowflake(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load all six snowflake tables, write the daily sales report, and return a per-table summary."""
    source, warehouse = open_warehouse(spark, source_dir, warehouse_dir, SNOWFLAKE)
    warehouse.load(source)
    report = stored_sales_by_day(
        warehouse.read("fact_rental"), warehouse.read("dim_time")
    )
    with warehouse.store.transaction() as txn:
        txn.replace("report_sales_by_day", report)
    return warehouse.summary()


def load_star(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load all five star tables, skipping key conflicts, and return a per-table summary."""
    source, warehouse = open_warehouse(spark, source_dir, warehouse_dir, STAR)
    warehouse.load(source)
    return warehouse.summary()


def strict_star_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load each star table all-or-nothing, as a database would, and report which were rejected."""
    return _run_strict_load(spark, source_dir, warehouse_dir, STAR)


def strict_snowflake_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load each snowflake table all-or-nothing, and report how a rejection cascades to child tables."""
    return _run_strict_load(spark, source_dir, warehouse_dir, SNOWFLAKE)


def quarantine_report(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    layout: str = "snowflake",
) -> DataFrame:
    """Load a warehouse and report quarantined row counts and revenue by table and reason."""
    source, warehouse = open_warehouse(
        spark, source_dir, warehouse_dir, LAYOUTS[layout]
    )
    warehouse.load(source)
    return warehouse.refusals()


def star_sales_by_day(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the star fact table and report daily revenue from the stored tables, counting one payment per rental."""
    source, warehouse = open_warehouse(spark, source_dir, warehouse_dir, STAR)
    warehouse.load(source, "fact_rental")
    return stored_sales_by_day(
        warehouse.read("fact_rental"), warehouse.read("dim_time")
    )


def snowflake_category(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the category dimension: each category in use whose name fits the length limit."""
    return _load_table(spark, source_dir, warehouse_dir, SNOWFLAKE, "dim_category")


def load_dim_store(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    layout: str = "snowflake",
) -> DataFrame:
    """Load the store dimension, with city and country names. Stores without a country are excluded."""
    return _load_table(spark, source_dir, warehouse_dir, LAYOUTS[layout], "dim_store")


def snowflake_film(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the snowflake film dimension: films whose title fits and whose only category has been loaded."""
    return _load_table(spark, source_dir, warehouse_dir, SNOWFLAKE, "dim_film")


def snowflake_actor(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the snowflake actor bridge: one row per credit of a loaded film, with a surrogate key."""
    return _load_table(spark, source_dir, warehouse_dir, SNOWFLAKE, "bridge_actor")


def snowflake_fact(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the snowflake fact table: one row per sale whose film and store have been loaded."""
    return _load_table(spark, source_dir, warehouse_dir, SNOWFLAKE, "fact_rental")


def star_film(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the star film dimension: each categorised film with the name of its lowest-id category."""
    return _load_table(spark, source_dir, warehouse_dir, STAR, "dim_film")


def star_actor(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the star actor bridge: all credits, with surrogate keys ordered by film and then by actor."""
    return _load_table(spark, source_dir, warehouse_dir, STAR, "bridge_actor")


def star_fact(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the star fact table: one row per rental with a sale, keeping its lowest amount."""
    return _load_table(spark, source_dir, warehouse_dir, STAR, "fact_rental")


def _run_strict_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None, layout: Layout
) -> DataFrame:
    source, warehouse = open_warehouse(spark, source_dir, warehouse_dir, layout)
    schema = (
        "table_name string, candidate_rows bigint, bad_rows bigint, written_rows bigint"
    )
    return create_literal_df(spark, warehouse.load_strictly(source), schema)


def _load_table(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None,
    layout: Layout,
    table_name: str,
) -> DataFrame:
    source, warehouse = open_warehouse(spark, source_dir, warehouse_dir, layout)
    warehouse.load(source, table_name)
    return warehouse.read(table_name)

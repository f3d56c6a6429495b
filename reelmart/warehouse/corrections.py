"""Handle later film, store and city corrections in an append-only warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.plans.catalogue import film_label_columns
from reelmart.plans.revisions import apply_revisions
from reelmart.plans.stores import store_geography
from reelmart.warehouse.layouts import SNOWFLAKE, STAR
from reelmart.warehouse.tables import Warehouse, open_warehouse


def release_held_sales(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the snowflake schema from the corrected source and return the sales that previously could not be loaded.

    The first call brings the warehouse up to date without the corrections, so the result contains only sales
    released by them. Existing rows are unchanged, and released rows are removed from quarantine.
    """
    source, warehouse = open_warehouse(spark, source_dir, warehouse_dir, SNOWFLAKE)
    if "first_corrected_run" not in warehouse.store.marks:
        warehouse.load(source, "fact_rental")
        with warehouse.store.transaction() as txn:
            txn.marks["first_corrected_run"] = warehouse.next_run()
    warehouse.load(apply_revisions(source), "fact_rental")
    is_released = F.col("load_run") >= warehouse.store.marks["first_corrected_run"]
    return (
        warehouse.read("fact_rental", with_run=True)
        .filter(is_released)
        .drop("load_run")
    )


def stale_dimension_rows(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the star schema's store and film attributes that differ from the corrected source.

    Missing stores and films are loaded first, without the corrections. The comparison ignores trailing spaces.
    """
    source, warehouse = open_warehouse(spark, source_dir, warehouse_dir, STAR)
    warehouse.load(source, "dim_store", "dim_film")
    corrected = apply_revisions(source)
    store_diffs = _diff_dimension(warehouse, "dim_store", store_geography(corrected))
    return store_diffs.unionByName(
        _diff_dimension(
            warehouse,
            "dim_film",
            corrected["film"].select("film_id", *film_label_columns()),
        )
    )


def _diff_dimension(warehouse: Warehouse, table: str, current: DataFrame) -> DataFrame:
    key, *attribute_cols = warehouse.layout[table].columns
    joined = warehouse.read(table).join(
        current.select(key, F.struct(*attribute_cols).alias("now")), key, "left"
    )
    stack_args = ", ".join(
        f"'{column}', {column}, now.{column}" for column in attribute_cols
    )
    return joined.selectExpr(
        f"'{table}' AS table_name",
        f"{key} AS row_id",
        f"stack({len(attribute_cols)}, {stack_args}) AS (column_name, loaded_value, source_value)",
        "now IS NULL AS source_gone",
    ).filter("rtrim(loaded_value) IS DISTINCT FROM rtrim(source_value)")

"""Pre-load checks for source rows that would violate a warehouse constraint."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.money import overflows
from reelmart.functions.timestamps import TimestampLike, resolve_job_timestamp
from reelmart.operators.constraints import (
    find_key_violations,
    find_length_violations,
    find_null_violations,
    find_orphan_keys,
)
from reelmart.plans.pricing import with_late_fee, with_rental_rate
from reelmart.sources.operational import Source

# The column that the warehouse or the rental desk uses as each source table's unique key.
UNIQUE_KEYS = {
    "payment": "rental_id",
    "film_category": "film_id",
    "desk_request": "request_id",
}

# (child table, key column, parent table). The column has the same name in both tables.
FOREIGN_KEYS = (
    ("payment", "rental_id", "rental"),
    ("rental", "inventory_id", "inventory"),
    ("rental", "customer_id", "rental_customer"),
    ("rental", "staff_id", "staff"),
    ("inventory", "film_id", "film"),
    ("film_actor", "film_id", "film"),
    ("film_actor", "actor_id", "actor"),
    ("staff", "store_id", "store"),
    ("store", "city_id", "city"),
    ("rental_customer", "city_id", "city"),
)

# Source columns that map to NOT NULL warehouse columns.
REQUIRED_COLUMNS = {
    "payment": ("amount",),
    "film": ("title",),
    "actor": ("first_name", "last_name"),
    "city": ("city", "country"),
}

# Warehouse length limit, in characters, for each source string column.
MAX_LENGTHS = {
    "film": {"title": 255},
    "actor": {"first_name": 45, "last_name": 45},
    "city": {"city": 50, "country": 50},
    "category": {"category_name": 25},
}

# Ten days at the maximum rental rate (99.99) still fit in the amount type.
_OVERFLOW_SAFE_DAYS = 10


def check_primary_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return null or duplicate key values with their row counts."""
    source = Source(spark, source_dir)
    return _union_all(
        find_key_violations(source[table], [key]).selectExpr(
            f"'{table}' AS check_name", f"{key} AS key_value", "row_count"
        )
        for table, key in UNIQUE_KEYS.items()
    )


def check_foreign_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return orphaned foreign keys with the number of rows the loads would drop for each."""
    source = Source(spark, source_dir)
    return _union_all(
        find_orphan_keys(source[child], source[parent], key).selectExpr(
            f"'{child}.{key}' AS child_column", f"{key} AS missing_id", "row_count"
        )
        for child, key, parent in FOREIGN_KEYS
    )


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find nulls in columns that the warehouse requires. ``row_id`` is the value of the row's first column."""
    source = Source(spark, source_dir)
    return _union_all(
        _qualify_column_names(
            table,
            find_null_violations(source[table], source[table].columns[0], columns),
        )
        for table, columns in REQUIRED_COLUMNS.items()
    )


def check_length(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find strings over the warehouse length limit, distinguishing rejected values from harmless trailing spaces."""
    source = Source(spark, source_dir)
    return _union_all(
        _qualify_column_names(
            table,
            find_length_violations(source[table], source[table].columns[0], limits),
        )
        for table, limits in MAX_LENGTHS.items()
    )


def check_precision(
    spark: SparkSession, source_dir: str, as_of: TimestampLike = "now"
) -> DataFrame:
    """Find rentals whose late fee overflows the amount type. Open rentals are priced at ``as_of``."""
    source = Source(spark, source_dir)
    rental_fees = with_late_fee(
        with_rental_rate(source, source["rental"]),
        F.coalesce("return_date", resolve_job_timestamp(spark, as_of)),
    )
    # The days_late predicate does not depend on the rate, so Spark pushes it below the join.
    violations = rental_fees.filter(
        (F.col("days_late") > _OVERFLOW_SAFE_DAYS) & overflows("fee")
    )
    return violations.selectExpr(
        "rental_id", "return_date IS NULL AS is_open", "days_late", "fee"
    )


def _qualify_column_names(table: str, violations: DataFrame) -> DataFrame:
    return violations.withColumn(
        "column_name", F.concat(F.lit(f"{table}."), "column_name")
    )


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)

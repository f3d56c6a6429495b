"""Read-only reports on a loaded warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.money import sum_amounts, sum_totals
from reelmart.sources.table_store import TableStore


def warehouse_sales_report(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return daily and monthly revenue from a warehouse of either layout, without reading the source or writing.

    ``grain`` is ``day`` or ``month``; ``return_day`` is null for monthly rows. Quarantined and uncommitted
    rows are excluded.
    """
    store = TableStore(spark, warehouse_dir)
    grouped_facts = store.read("fact_rental").groupBy("time_id")
    rental_totals = grouped_facts.agg(
        F.count("*").alias("fact_rows"), sum_amounts("amount").alias("total")
    )
    date_columns = ["year", "month", "return_day"]
    aggregates = F.sum("fact_rows").alias("fact_rows"), sum_totals("total").alias(
        "total"
    )
    daily_totals = (
        rental_totals.join(store.read("dim_time"), "time_id")
        .groupBy(*date_columns)
        .agg(*aggregates)
    )
    rollup = daily_totals.groupingSets(
        [date_columns, date_columns[:2]], *date_columns
    ).agg(*aggregates)
    grain = F.when(F.isnull("return_day"), "month").otherwise("day")
    return rollup.select(
        F.lit(store.marks["layout"]).alias("layout"), grain.alias("grain"), "*"
    )

"""Revenue reports by time, geography and category. See ``reelmart.plans.sales`` for the definition of a sale."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.functions.money import TOTAL_TYPE, total_or_zero, sum_amounts, sum_totals
from reelmart.plans.catalogue import main_category
from reelmart.plans.sales import sales_per_rental
from reelmart.plans.stores import store_geography
from reelmart.sources.operational import Source


def sales_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate revenue by return date, sorted by month number and then date, so years are interleaved."""
    return _daily_totals(sales_per_rental(Source(spark, source_dir)))


def stored_sales_by_day(fact: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Compute the ``sales_by_day`` report from stored star or snowflake schema tables."""
    totals_by_time_id = fact.groupBy("time_id").agg(
        sum_amounts("amount").alias("total")
    )
    return _daily_totals(totals_by_time_id.join(dim_time, "time_id"))


def sales_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate revenue by the year and month of the return date."""
    by_month = sales_per_rental(Source(spark, source_dir)).groupBy("year", "month")
    return by_month.agg(sum_totals("total").alias("total"))


def layout_revenue_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare daily revenue between the snowflake schema and the star schema, which keeps one payment per rental."""
    return (
        sales_per_rental(Source(spark, source_dir))
        .groupBy("return_day")
        .agg(
            sum_totals("total").alias("snowflake_total"),
            sum_amounts("lowest").alias("star_total"),
            (F.sum("payments") - F.count("*")).alias("dropped_payments"),
        )
        .withColumn(
            "gap", (F.col("snowflake_total") - F.col("star_total")).cast(TOTAL_TYPE)
        )
    )


def sales_geography_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate revenue and rentals by store, with city and country subtotals and a grand total."""
    source = Source(spark, source_dir)
    # City and country can be null in the data, so derive the grain from the number of rolled-up columns.
    grain = F.expr("array('store', 'city', 'country', 'all')[bit_count(grouping_id())]")
    return (
        rentals_and_revenue(source, "store_id")
        .join(store_geography(source), "store_id")
        .rollup("country", "city", "store_id")
        .agg(
            grain.alias("grain"),
            F.sum("rentals").alias("rentals"),
            sum_totals("total").alias("total"),
        )
        .select("grain", "country", "city", "store_id", "rentals", "total")
    )


def sales_cube_year_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate revenue and rentals by year and each film's main (lowest ID) category, with all subtotals."""
    source = Source(spark, source_dir)
    categories = (
        source["film"]
        .select("film_id", main_category().alias("category"))
        .filter("category IS NOT NULL")
    )
    return (
        rentals_and_revenue(source, "year", "film_id")
        .join(categories, "film_id")
        .cube("year", "category")
        .agg(F.sum("rentals").alias("rentals"), sum_totals("total").alias("total"))
        .select(
            "year", "category.category_id", "category.category_name", "rentals", "total"
        )
    )


def store_sales_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return gap-filled daily revenue per store, with rolling seven-day and year-to-date totals."""
    by_day = sales_per_rental(Source(spark, source_dir)).groupBy(
        "store_id", F.col("return_day").alias("sale_day")
    )
    # After aggregation each store has one row per day, so window partition size is bounded by the date range.
    next_sale_day = F.lead("sale_day").over(
        Window.partitionBy("store_id").orderBy("sale_day")
    )
    gap_filled = (
        by_day.agg(sum_totals("total").alias("total"))
        .withColumn("quiet_until", F.coalesce(F.date_sub(next_sale_day, 1), "sale_day"))
        .withColumn("return_day", F.explode(F.sequence("sale_day", "quiet_until")))
        .withColumn(
            "total",
            total_or_zero(
                F.when(F.col("return_day") == F.col("sale_day"), F.col("total"))
            ),
        )
    )
    rolling_window = (
        Window.partitionBy("store_id")
        .orderBy("return_day")
        .rowsBetween(-6, Window.currentRow)
    )
    ytd_window = Window.partitionBy("store_id", F.year("return_day")).orderBy(
        "return_day"
    )
    return gap_filled.select(
        "store_id",
        "return_day",
        "total",
        F.sum("total").over(rolling_window).cast(TOTAL_TYPE).alias("last_7_days"),
        F.sum("total").over(ytd_window).cast(TOTAL_TYPE).alias("year_to_date"),
    )


def rentals_and_revenue(source: Source, *group_cols: str) -> DataFrame:
    """Return the number of ``rentals`` with a sale and their ``total`` revenue for each group."""
    grouped = sales_per_rental(source).groupBy(*group_cols)
    return grouped.agg(
        F.count("*").alias("rentals"), sum_totals("total").alias("total")
    )


def _daily_totals(sales: DataFrame) -> DataFrame:
    totals = sales.groupBy("month", "return_day").agg(
        sum_totals("total").alias("total")
    )
    return totals.select("total", "month", "return_day").orderBy("month", "return_day")

"""Customer rental and payment reports. Each starts with a partial aggregation to limit skew from shared accounts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.functions.money import total_or_zero, sum_amounts, sum_totals
from reelmart.functions.timestamps import calendar_date, month_start
from reelmart.operators.pairs import find_frequent_pairs
from reelmart.plans.catalogue import film_inventory
from reelmart.plans.pricing import with_late_fee, with_rental_rate
from reelmart.sources.operational import Source


def customer_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize rentals, late returns, late fees and payments for each customer."""
    source = Source(spark, source_dir)
    rental_counts = (
        source["rental"]
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("rentals"),
            F.count_if(F.isnull("return_date")).alias("open_rentals"),
        )
    )
    late_return_totals = (
        with_late_fee(with_rental_rate(source, source["rental"]), "return_date")
        .filter("days_late > 0")
        .groupBy("customer_id")
        .agg(F.count("*").alias("late_rentals"), sum_totals("fee").alias("late_fees"))
    )
    payment_totals = (
        source["payment"]
        .groupBy("customer_id")
        .agg(sum_amounts("amount").alias("paid"))
    )
    return (
        source["rental_customer"]
        .select("customer_id")
        .join(rental_counts, "customer_id", "left")
        .join(late_return_totals, "customer_id", "left")
        .join(payment_totals, "customer_id", "left")
        .fillna(0, ["rentals", "open_rentals", "late_rentals"])
        .withColumns(
            {"late_fees": total_or_zero("late_fees"), "paid": total_or_zero("paid")}
        )
    )


def customer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first rental month."""
    rentals = Source(spark, source_dir)["rental"].dropna(
        subset=["customer_id", "rental_date"]
    )
    # Partitions stay small in both windows, with one row per month.
    cohort_month = F.min("month").over(Window.partitionBy("customer_id"))
    cohort_size = F.first("active_customers").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    months_since = F.expr(
        "12 * (year(month) - year(cohort_month)) + month(month) - month(cohort_month)"
    )
    return (
        rentals.groupBy("customer_id", month_start("rental_date").alias("month"))
        .count()
        .withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_customers"), F.sum("count").alias("rentals"))
        .withColumn("retention", F.col("active_customers") / cohort_size)
    )


def films_rented_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return pairs of films that co-occur in at least two baskets, with their lift.

    A basket is the set of films rented by one customer from one staff member on one day.
    """
    source = Source(spark, source_dir)
    rentals = source["rental"].dropna(subset=["customer_id", "staff_id", "rental_date"])
    basket_items = rentals.join(film_inventory(source), "inventory_id").select(
        "customer_id",
        "staff_id",
        calendar_date("rental_date").alias("day"),
        F.col("film_id").alias("item"),
    )
    pairs = find_frequent_pairs(basket_items, basket=["customer_id", "staff_id", "day"])
    return pairs.withColumnsRenamed({"item_a": "film_a", "item_b": "film_b"})

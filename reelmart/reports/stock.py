"""Inventory reports on available, rented and overdue copies."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.functions.fees import due_at
from reelmart.functions.timestamps import (
    TimestampLike,
    calendar_date,
    ceil_to_date,
    resolve_job_timestamp,
)
from reelmart.operators.partitioning import repartition_across_cluster
from reelmart.plans.pricing import with_late_fee, with_rental_rate
from reelmart.plans.stores import store_rentals
from reelmart.sources.operational import Source
from reelmart.sources.scratch import materialize


def overdue_rentals(
    spark: SparkSession, source_dir: str, as_of: TimestampLike = "now"
) -> DataFrame:
    """Return open rentals that are past due at ``as_of``, with the customer's email and the accrued late fee."""
    source = Source(spark, source_dir)
    as_of_ts = resolve_job_timestamp(spark, as_of)
    open_rentals = (
        source["rental"]
        .filter("return_date IS NULL")
        .withColumn("due_at", due_at("rental_date"))
    )
    return (
        with_late_fee(
            with_rental_rate(
                source, open_rentals.filter(F.col("due_at") < as_of_ts), "title"
            ),
            as_of_ts,
        )
        .join(
            source["rental_customer"].select("customer_id", "email"),
            "customer_id",
            "left",
        )
        .selectExpr(
            "rental_id",
            "customer_id",
            "email",
            "title",
            "due_at",
            "days_late",
            "fee AS accrued_fee",
        )
    )


def film_availability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count available and rented copies per film and store, with the earliest due date."""
    source = Source(spark, source_dir)
    open_rentals = (
        source["rental"].filter("return_date IS NULL").groupBy("inventory_id")
    )
    copies_out = open_rentals.agg(
        F.lit(True).alias("is_out"), F.min("rental_date").alias("out_since")
    )
    return (
        source["inventory"]
        .join(source["store"], "store_id", "left_semi")
        .join(copies_out, "inventory_id", "left")
        .groupBy("film_id", "store_id")
        .agg(
            F.count("*").alias("copies"),
            F.count("is_out").alias("copies_out"),
            (F.count("*") - F.count("is_out")).alias("copies_in"),
            due_at(F.min("out_since")).alias("next_due_at"),
        )
        .join(source["film"], "film_id", "left_semi")
    )


def rentals_out_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count open and overdue rentals per store at the start of each day.

    To avoid exploding rentals into one row per day, each contributes +1 on the day it enters a state and
    -1 on the day it leaves. A running sum over each store's date spine gives the daily counts.
    """
    rentals = store_rentals(Source(spark, source_dir)).filter("rental_date IS NOT NULL")
    intervals = materialize(
        rentals.groupBy(
            "store_id",
            calendar_date("rental_date").alias("rented_on"),
            ceil_to_date("rental_date").alias("out_from"),
            F.date_add(calendar_date(due_at("rental_date")), 1).alias("overdue_from"),
            ceil_to_date("return_date").alias("back_from"),
        ).count()
    )
    days = intervals.agg(F.sequence(F.min("rented_on"), F.max("rented_on"))).scalar()
    calendar = repartition_across_cluster(
        intervals.select("store_id").distinct(), "store_id"
    ).withColumn("days", days)
    date_spine = calendar.selectExpr(
        "store_id", "explode(days) AS calendar_day", "true AS is_reported"
    )
    deltas = (
        date_spine.unionByName(
            _daily_state_deltas(intervals, "out"), allowMissingColumns=True
        )
        .unionByName(
            _daily_state_deltas(intervals, "overdue"), allowMissingColumns=True
        )
        .groupBy("store_id", "calendar_day")
        .agg(
            F.max("is_reported").alias("is_reported"),
            F.sum("out").alias("out"),
            F.sum("overdue").alias("overdue"),
        )
        .fillna({"out": 0, "overdue": 0})
    )
    cumulative_window = Window.partitionBy("store_id").orderBy("calendar_day")
    counts = {
        f"rentals_{state}": F.sum(state).over(cumulative_window)
        for state in ("out", "overdue")
    }
    return (
        deltas.withColumns(counts)
        .filter("is_reported")
        .select("store_id", "calendar_day", *counts)
    )


def _daily_state_deltas(intervals: DataFrame, state: str) -> DataFrame:
    """Return signed rental count deltas for the days on which rentals enter and leave ``state``."""
    state_intervals = intervals.filter(f"back_from IS NULL OR back_from > {state}_from")
    deltas_expr = (
        f"stack(2, {state}_from, count, back_from, -count) AS (calendar_day, {state})"
    )
    return state_intervals.selectExpr("store_id", deltas_expr).filter(
        "calendar_day IS NOT NULL"
    )

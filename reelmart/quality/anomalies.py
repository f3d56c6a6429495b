"""Detect data anomalies that no constraint catches because the desk routines do not validate them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.money import multiply_price, sum_amounts, sum_totals
from reelmart.functions.timestamps import date_parts
from reelmart.operators.graphs import connected_components
from reelmart.operators.guards import with_rejection_status
from reelmart.operators.lookups import skew_aware_join, with_group_totals
from reelmart.operators.ordering import MAX_WINDOW_ROWS, running_totals
from reelmart.operators.sessions import sessionize
from reelmart.plans.catalogue import film_inventory
from reelmart.plans.stores import staff_stores
from reelmart.sources.operational import Source

MIN_PHONE_DIGITS = 7


def revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate all payments by month and outcome: included in the sales report, or the exclusion reason."""
    source = Source(spark, source_dir)
    rentals = (
        source["rental"]
        .join(staff_stores(source), "staff_id", "left")
        .join(film_inventory(source), "inventory_id", "left")
    )
    rental_statuses = with_rejection_status(
        rentals,
        "reported",
        open_rental=F.isnull("return_date"),
        no_film=F.isnull("film_id"),
        no_store=F.isnull("store_id"),
    )
    # Pre-aggregate so that a rental with many payments does not become a hot key in the join.
    payment_totals = (
        source["payment"]
        .withColumns({**date_parts("payment_date"), "is_blank": F.isnull("amount")})
        .groupBy("rental_id", "year", "month", "is_blank")
        .agg(F.count("*").alias("payments"), sum_amounts("amount").alias("total"))
    )
    return (
        payment_totals.join(
            rental_statuses.select("rental_id", "status"), "rental_id", "left"
        )
        .groupBy(
            "year",
            "month",
            F.expr(
                "IF(is_blank, 'no_amount', coalesce(status, 'no_rental')) AS outcome"
            ),
        )
        .agg(F.sum("payments").alias("payments"), sum_totals("total").alias("total"))
    )


def repeated_payments(
    spark: SparkSession, source_dir: str, gap_minutes: int = 5
) -> DataFrame:
    """Find likely duplicate charges by sessionizing payments with the same rental and amount."""
    charges = Source(spark, source_dir)["payment"].filter(
        "rental_id IS NOT NULL AND amount > 0"
    )
    sessions = sessionize(
        charges, ["rental_id", "amount"], "payment_date", 60 * gap_minutes
    )
    duplicates = sessions.filter("events > 1").withColumnRenamed("events", "payments")
    return duplicates.withColumn(
        "excess", multiply_price(F.col("payments") - 1, "amount")
    )


def overlapping_rentals(
    spark: SparkSession, source_dir: str, max_window_rows: int = MAX_WINDOW_ROWS
) -> DataFrame:
    """Find rentals of a copy that was still rented out, with the count and earliest of the blocking rentals.

    A sweep-line algorithm avoids a self-join. Each copy's events are scanned in reverse time order:
    a return increments the active rental count, and the rental's start decrements it.
    """
    rentals = Source(spark, source_dir)["rental"].dropna(
        subset=["inventory_id", "rental_date"]
    )
    has_duration = "(return_date IS NULL OR return_date > rental_date)"
    starts = rentals.selectExpr(
        "inventory_id",
        "rental_date AS at",
        "rental_id",
        f"IF({has_duration}, -1L, 0L) AS holders",
    )
    ends = rentals.filter(has_duration).selectExpr(
        "inventory_id",
        "return_date AS at",
        "1L AS holders",
        "struct(rental_date, rental_id) AS first_holder",
    )
    # End events have a null rental_id, so a start sorts before a return at the same timestamp and does not count it.
    sweep_order = [F.desc_nulls_first("at"), F.desc_nulls_last("rental_id")]
    events = starts.unionByName(ends, allowMissingColumns=True)
    aggregations = {"holders": F.sum, "first_holder": F.min}
    return (
        running_totals(
            events, ["inventory_id"], sweep_order, aggregations, max_window_rows
        )
        .filter("rental_id IS NOT NULL AND holders > 0")
        .selectExpr(
            "rental_id",
            "inventory_id",
            "at AS rental_date",
            "holders AS blockers",
            "first_holder.rental_id AS first_blocker_id",
        )
    )


def duplicate_customer_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group accounts that are transitively connected by a shared email or phone number.

    Each account is linked only to the lowest customer ID with the same contact, so the edge count grows
    linearly rather than quadratically with the number of accounts sharing that contact.
    """
    accounts = Source(spark, source_dir)["rental_customer"]
    edges = with_group_totals(
        _normalize_contacts(accounts), ["contact"], F.min("node").alias("parent")
    )
    components = connected_components(edges).selectExpr(
        "node AS customer_id", "component AS group_id"
    )
    # Add 1 because a group's lowest customer ID has no row in ``components``.
    group_sizes = components.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    account_groups = accounts.join(components, "customer_id", "left").select(
        "customer_id", F.coalesce("group_id", "customer_id").alias("group_id")
    )
    return skew_aware_join(account_groups, group_sizes, ["group_id"]).fillna(
        {"group_size": 1}
    )


def _normalize_contacts(accounts: DataFrame) -> DataFrame:
    """Normalize emails and phones and drop placeholders. Only emails contain an @, so the two cannot collide."""
    email = F.lower(F.trim("email"))
    digits = F.regexp_replace("phone", "[^0-9]", "")
    contacts = F.array(
        F.when(email.contains("@"), email),
        F.when(F.length(digits) >= MIN_PHONE_DIGITS, digits),
    )
    return accounts.select(
        F.col("customer_id").alias("node"), F.explode(contacts).alias("contact")
    ).dropna()

"""Derive sales facts from payments.

A *sale* is a payment with a non-null amount for a returned rental that has a matching film and
store. The sale date is the return date. Duplicate payments count as separate sales.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.money import sum_amounts
from reelmart.functions.timestamps import calendar_date, date_parts
from reelmart.operators.constraints import parent_flag_name
from reelmart.operators.lookups import skew_aware_join
from reelmart.operators.multisets import count_copies
from reelmart.plans.catalogue import film_inventory
from reelmart.plans.stores import staff_stores
from reelmart.sources.operational import Source

# Source tables that determine whether a payment qualifies as a sale.
SALE_SOURCES = ("rental", "inventory", "film", "staff", "store")

ReadTable = Callable[[str], DataFrame]


def returned_rentals(source: Source) -> DataFrame:
    """Select returned rentals and add the time dimension columns. That dimension has one row per returned rental."""
    return (
        source["rental"]
        .filter("return_date IS NOT NULL")
        .withColumns(
            {"time_id": F.col("rental_id"), "return_day": calendar_date("return_date")}
        )
        .withColumns(date_parts("return_day"))
    )


def join_rental_facts(
    source: Source,
    payments: DataFrame,
    read_dimension: ReadTable | None = None,
    how: str = "inner",
) -> DataFrame:
    """Enrich ``payments`` with the rental's film, store and time columns, joining on ``rental_id``.

    Rows that cannot qualify as sales are dropped, or get a null ``film_id`` with ``how="left"``. The time
    dimension is keyed by rental, so it comes from the same scan. Payments are joined first so that a small
    batch filters out unrelated rentals before the remaining joins.

    If ``read_dimension`` is given, flag columns indicate whether each key exists in its stored dimension. Each
    lookup runs where the data is already partitioned by that key, saving one fact table shuffle per dimension.
    """

    def with_parent_flag(df: DataFrame, key: str, dimension: str) -> DataFrame:
        if read_dimension is None:
            return df
        return df.join(
            read_dimension(dimension).select(
                key, F.lit(True).alias(parent_flag_name(key))
            ),
            key,
            "left",
        )

    staff = with_parent_flag(staff_stores(source), "store_id", "dim_store")
    films = with_parent_flag(source["film"].select("film_id"), "film_id", "dim_film")
    inventory = skew_aware_join(
        source["inventory"].select("inventory_id", "film_id"),
        films,
        ["film_id"],
        "inner",
    )
    rentals = returned_rentals(source).select(
        "rental_id", "inventory_id", "staff_id", "return_day"
    )
    facts = payments.join(rentals.join(staff, "staff_id"), "rental_id", how).withColumn(
        "time_id", F.col("rental_id")
    )
    return (
        with_parent_flag(facts, "time_id", "dim_time")
        .join(inventory, "inventory_id", how)
        .withColumns(date_parts("return_day"))
    )


def sale_eligible_rentals(source: Source) -> DataFrame:
    """Return the film, store and return day of each rental whose payments qualify as sales."""
    rentals = (
        returned_rentals(source)
        .join(staff_stores(source), "staff_id")
        .join(film_inventory(source), "inventory_id")
    )
    return rentals.select(
        "rental_id", "film_id", "store_id", "time_id", "return_day", "month"
    )


def sales(source: Source) -> DataFrame:
    """Return payment-level facts with time dimension columns. Duplicates are collapsed and counted in ``copies``."""
    return join_rental_facts(source, count_copies(_payment_amounts(source)))


def sales_per_rental(source: Source) -> DataFrame:
    """Aggregate sales per rental into a count (``payments``), sum (``total``) and minimum amount (``lowest``).

    Payments are pre-aggregated before the shuffle, and reports can count rentals without a distinct.
    """
    rental_totals = (
        _payment_amounts(source)
        .groupBy("rental_id")
        .agg(
            F.count("*").alias("payments"),
            sum_amounts("amount").alias("total"),
            F.min("amount").alias("lowest"),
        )
    )
    return join_rental_facts(source, rental_totals)


def _payment_amounts(source: Source) -> DataFrame:
    return source["payment"].filter("amount IS NOT NULL").select("rental_id", "amount")

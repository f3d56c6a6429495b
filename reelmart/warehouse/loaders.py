"""Loaders that derive each warehouse table from the source.

A loader takes the source and the stored table, and returns the rows missing from that table, which
makes it idempotent. Constraints are validated afterwards by the ``Warehouse``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.changes import insert_missing, insert_skip_conflicts
from reelmart.operators.multisets import find_missing_copies
from reelmart.plans.catalogue import film_credits
from reelmart.plans.sales import ReadTable, join_rental_facts, returned_rentals
from reelmart.plans.stores import store_geography
from reelmart.sources.operational import Source


def snowflake_categories(source: Source, stored: DataFrame) -> DataFrame:
    return insert_missing(stored, source["category"], ["category_id"])


def snowflake_stores(source: Source, stored: DataFrame) -> DataFrame:
    return insert_missing(stored, _stores_with_country(source), ["store_id"])


def snowflake_times(source: Source, stored: DataFrame) -> DataFrame:
    return insert_missing(stored, returned_rentals(source), ["time_id"])


def snowflake_films(source: Source, stored: DataFrame) -> DataFrame:
    """Return one row per new film and category, so a film with multiple categories violates the primary key."""
    return insert_missing(stored, _categorised_films(source), ["film_id"])


def snowflake_credits(source: Source, stored: DataFrame) -> DataFrame:
    return insert_missing(stored, film_credits(source), ["film_id", "actor_id"])


def snowflake_sales(
    source: Source, stored: DataFrame, loaded: ReadTable | None = None
) -> DataFrame:
    """Return the missing sales, with the number of rows to insert in ``copies``.

    Payments have no primary key, so identical payments are reconciled by count.
    """
    return join_rental_facts(
        source,
        find_missing_copies(stored, source["payment"].select("rental_id", "amount")),
        loaded,
    )


def star_stores(source: Source, stored: DataFrame) -> DataFrame:
    return insert_skip_conflicts(
        stored, _stores_with_country(source), ["store_id"], ["country", "city"]
    )


def star_times(source: Source, stored: DataFrame) -> DataFrame:
    return insert_skip_conflicts(
        stored, returned_rentals(source), ["time_id"], ["return_day"]
    )


def star_films(source: Source, stored: DataFrame) -> DataFrame:
    """Return one row per new film, resolving key conflicts by keeping the lowest category id."""
    return insert_skip_conflicts(
        stored, _categorised_films(source), ["film_id"], ["category_id"]
    )


def star_credits(source: Source, stored: DataFrame) -> DataFrame:
    return insert_skip_conflicts(
        stored, film_credits(source), ["film_id", "actor_id"], ["last_name"]
    )


def star_sales(
    source: Source, stored: DataFrame, loaded: ReadTable | None = None
) -> DataFrame:
    """Return one row per new rental, resolving key conflicts by keeping the lowest payment amount.

    A rental with null payment amounts gets a separate row, even if already stored, so that validation sees them.
    """
    payments = source["payment"].select("rental_id", "amount")
    min_amounts = (
        payments.dropna().groupBy("rental_id").agg(F.min("amount").alias("amount"))
    )
    null_amounts = payments.filter("amount IS NULL").distinct()
    return join_rental_facts(
        source,
        insert_missing(stored, min_amounts, ["rental_id"]).unionByName(null_amounts),
        loaded,
    )


def _stores_with_country(source: Source) -> DataFrame:
    return store_geography(source).filter("country_id IS NOT NULL")


def _categorised_films(source: Source) -> DataFrame:
    return source["film"].select(
        "film_id", F.col("title").alias("film_title"), F.inline("categories")
    )

"""Reproduce the legacy database routines, including their bugs, for reconciliation during a migration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.desk.signups import resolve_sign_up_locations
from reelmart.functions.money import AMOUNT_TYPE
from reelmart.operators.guards import OK, with_rejection_status
from reelmart.operators.lookups import skew_aware_join, with_group_totals
from reelmart.sources.operational import Source
from reelmart.sources.schemas import RETURN


def process_returns_as_written(spark: SparkSession, source_dir: str) -> DataFrame:
    """Process return requests using the legacy routine's logic, which never charged a fee.

    The routine calculated the fee before setting the return date, so no rental was ever late, and it used
    ``inventory_id`` as ``film_id``. The fee is 0.00 if that lookup happens to find a rate, and null otherwise.
    """
    source = Source(spark, source_dir)
    rentals = source["rental"].selectExpr(
        "rental_id",
        "inventory_id AS film_id",
        "return_date IS NOT NULL AS was_returned",
    )
    requests = source.calls(RETURN, "rental_id")
    enriched = (
        with_group_totals(
            requests, ["rental_id"], F.min("request_id").alias("first_request")
        )
        .join(rentals, "rental_id", "left")
        .join(source["film"], "film_id", "left")
    )
    validated = with_rejection_status(
        enriched,
        unknown_rental=F.isnull("was_returned"),
        already_returned=F.expr("was_returned OR first_request < request_id"),
    )
    fee = F.when(
        (F.col("status") == OK) & F.isnotnull("rental_rate"), F.lit(0).cast(AMOUNT_TYPE)
    )
    return validated.select("request_id", "rental_id", "status", fee.alias("fee"))


def onboard_cities_as_written(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the cities that the legacy sign-up routine inserts, including those left without a country.

    The routine inserted the city before the country, so a request that adds both leaves the city's ``country_id``
    null. It failed on a new city whose country name maps to multiple ids, so requests with such a name insert nothing.
    """
    source = Source(spark, source_dir)
    ambiguous_countries = (
        source["country"]
        .groupBy(F.col("country").alias("country_name"))
        .count()
        .filter("count > 1")
    )
    valid_requests = skew_aware_join(
        source["desk_request"], ambiguous_countries, ["country_name"], "left_anti"
    )
    new_cities = resolve_sign_up_locations(
        source.with_tables(desk_request=valid_requests)
    ).filter("adds_city")
    return new_cities.selectExpr(
        "city_id",
        "city",
        "IF(adds_country, NULL, country_id) AS country_id",
        "request_id",
    )

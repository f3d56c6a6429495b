"""Process customer sign-ups and create any missing cities and countries they reference.

Names must match exactly. Cities are matched by name only, regardless of country.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.desk.books import OperationalStore
from reelmart.functions.timestamps import TimestampLike, resolve_job_timestamp
from reelmart.operators.changes import get_or_create, get_next_key
from reelmart.operators.guards import raise_on_status, with_rejection_status
from reelmart.operators.lookups import skew_aware_join, lookup_scalar
from reelmart.operators.ordering import assign_sequential_keys
from reelmart.sources.operational import Source
from reelmart.sources.schemas import ADDRESS_COLUMNS, SIGN_UP
from reelmart.sources.scratch import materialize
from reelmart.sources.table_store import Transaction

_CUSTOMER_COLUMNS = ("store_id", "first_name", "last_name", "email")
_ADDRESS_COLUMNS = ("address", "address2", "district", "postal_code", "phone")


def onboard_customers(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: TimestampLike = "now",
) -> DataFrame:
    """Sign up customers: get or create each country and city, then insert an address and an active account.

    Every request creates a new address and account, even if the customer is already registered.
    """
    op_store = OperationalStore(
        spark, source_dir, target_dir, "onboard_customers", [SIGN_UP]
    )
    now = resolve_job_timestamp(spark, as_of)
    op_store.apply(
        "sign_ups", lambda tables, change: add_customers(tables, change, now)
    )
    return op_store.store.read("new_rental_customer").select(
        "request_id",
        "customer_id",
        "address_id",
        "city_id",
        "country_id",
        *_CUSTOMER_COLUMNS,
        "active",
        "last_update",
    )


def get_or_create_places(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Insert the missing countries and cities referenced by sign-ups, and return the inserted rows."""
    op_store = OperationalStore(
        spark, source_dir, target_dir, "get_or_create_places", [SIGN_UP]
    )
    op_store.apply("places", _append_new_locations)
    return op_store.store.read("added_place")


def lookup_signup_country(
    spark: SparkSession, source_dir: str, strict: bool = False
) -> DataFrame:
    """Resolve each sign-up's country to a single id. Ambiguous names are flagged, or raise an error if ``strict``."""
    source = Source(spark, source_dir)
    requests = source.calls(SIGN_UP, "country_name").withColumnRenamed(
        "country_name", "country"
    )
    lookup_results = lookup_scalar(
        requests, source["country"], ["country"], "country_id"
    )
    responses = with_rejection_status(
        lookup_results,
        "found",
        unknown=F.col("matches") == 0,
        ambiguous=F.col("matches") > 1,
    )
    if strict:
        raise_on_status(responses, ["ambiguous"], "request_id")
    return responses.select("request_id", "status", "matches", "country_id")


def misplaced_signups(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the sign-ups whose city name resolves to a city that is not in the requested country.

    The city may already exist or be created by an earlier sign-up. ``status`` is ``other_country``, or
    ``no_country`` if the city's country name is null. Sign-ups with a null country are excluded.
    """
    source = Source(spark, source_dir)
    sign_ups = materialize(resolve_sign_up_locations(source))
    all_cities = source["city"].unionByName(
        _get_new_locations(sign_ups, source, "city")
    )
    city_countries = all_cities.selectExpr("city_id", "country AS city_country")
    joined = skew_aware_join(
        sign_ups.filter("country IS NOT NULL"), city_countries, ["city_id"]
    ).selectExpr(
        "request_id",
        "city AS city_name",
        "country AS country_name",
        "city_id",
        "city_country",
    )
    mismatches = joined.filter("city_country IS DISTINCT FROM country_name")
    return with_rejection_status(
        mismatches, "other_country", no_country=F.isnull("city_country")
    )


def resolve_sign_up_locations(tables: Source, *extra_columns: str) -> DataFrame:
    """Return sign-up requests with their ``country_id`` and ``city_id``, and flags for whether they create either."""
    requests = tables.calls(SIGN_UP, "city_name", "country_name", *extra_columns)
    renamed = requests.withColumnsRenamed(
        {"city_name": "city", "country_name": "country"}
    )
    with_country = get_or_create(
        tables["country"], renamed, "country", "country_id", "request_id"
    )
    return get_or_create(tables["city"], with_country, "city", "city_id", "request_id")


def add_customers(tables: Source, change: Transaction, now: Column) -> DataFrame:
    """Write the new countries, cities, addresses and accounts, parent tables first, and return the accounts."""
    numbered = assign_sequential_keys(
        resolve_sign_up_locations(tables, *_CUSTOMER_COLUMNS, *_ADDRESS_COLUMNS),
        "number",
        ["request_id"],
        start=0,
    )
    accounts = numbered.withColumns(
        {
            "customer_id": F.col("number")
            + get_next_key(tables["rental_customer"], "customer_id"),
            "address_id": F.col("number")
            + get_next_key(tables["address"], "address_id"),
            "active": F.lit(1),
            "last_update": now,
        }
    )
    change.append("new_country", _get_new_locations(accounts, tables, "country"))
    change.append("new_city", _get_new_locations(accounts, tables, "city"))
    change.append("new_address", accounts.select(*ADDRESS_COLUMNS))
    output_columns = (*tables["rental_customer"].columns, "request_id", "country_id")
    return change.append_and_read(
        "new_rental_customer", accounts.select(*output_columns)
    )


def _get_new_locations(
    sign_ups: DataFrame, tables: Source, table_name: str
) -> DataFrame:
    """Return new rows for the ``country`` or ``city`` table. A city gets its country from its first request."""
    return sign_ups.filter(f"adds_{table_name}").select(*tables[table_name].columns)


def _append_new_locations(tables: Source, change: Transaction) -> None:
    new_locations = materialize(
        resolve_sign_up_locations(tables).filter("adds_country OR adds_city")
    )
    for table_name in ("country", "city"):
        change.replace(
            table_name,
            tables[table_name].unionByName(
                _get_new_locations(new_locations, tables, table_name)
            ),
        )
    countries = new_locations.filter("adds_country").selectExpr(
        "'country' AS place_kind",
        "country_id AS place_id",
        "country AS place_name",
        "request_id",
    )
    cities = new_locations.filter("adds_city").selectExpr(
        "'city' AS place_kind",
        "city_id AS place_id",
        "city AS place_name",
        "country_id",
        "request_id",
    )
    change.append(
        "added_place", cities.unionByName(countries, allowMissingColumns=True)
    )

"""Validate rental requests and record new rentals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.desk.books import OperationalStore
from reelmart.functions.timestamps import parse_timestamp
from reelmart.operators.changes import insert_returning
from reelmart.operators.guards import OK, with_rejection_status
from reelmart.operators.lookups import with_exists_flag, skew_aware_join
from reelmart.sources.operational import Source
from reelmart.sources.schemas import RENT
from reelmart.sources.table_store import Transaction

_FOREIGN_KEYS = ("inventory_id", "customer_id", "staff_id")
_VALIDATION_FLAGS = (
    "unknown_copy",
    "unknown_customer",
    "unknown_staff",
    "copy_out",
    "asked_before",
)


def record_rentals(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Insert an open rental for each request and return its id. Requests with unparseable dates are quarantined.

    No other validation is done, so a checked-out copy can be rented again. See ``screen_rental_requests``.
    """
    operational_store = OperationalStore(
        spark, source_dir, target_dir, "record_rentals", [RENT]
    )
    operational_store.apply("rentals", _add_rentals)
    responses = operational_store.store.read("new_rental").unionByName(
        operational_store.store.read("quarantine_rental_request")
    )
    return responses.select(
        "request_id", "status", "rental_id", "rental_date", *_FOREIGN_KEYS
    )


def screen_rental_requests(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Flag pending rental requests that reference an unknown copy, customer or staff member, or an unavailable copy.

    Flagged requests are written to ``flagged_request`` and the rest to ``clear_request``.
    """
    source = Source(spark, source_dir)
    target = source.open_target(target_dir)
    with target.transaction() as txn:
        txn.drop("flagged_request")
        txn.drop("clear_request")
        is_flagged = F.expr(" OR ".join(_VALIDATION_FLAGS))
        txn.append_split(
            _validate_rental_requests(source),
            is_flagged,
            into="flagged_request",
            otherwise="clear_request",
        )
    return (
        target.read("flagged_request")
        .unionByName(target.read("clear_request"))
        .select("request_id", *_VALIDATION_FLAGS)
    )


def build_rental_responses(tables: Source) -> DataFrame:
    """Return one row per rental request with its ``status`` and, if accepted, the row to insert into ``rental``."""
    requests = tables.calls(
        RENT, "rental_date", "called_at", *_FOREIGN_KEYS
    ).withColumnsRenamed({"rental_date": "typed_date", "called_at": "last_update"})
    parsed = requests.withColumns(
        {
            "rental_date": parse_timestamp("typed_date"),
            "return_date": F.lit(None).cast("timestamp_ntz"),
        }
    )
    validated = with_rejection_status(
        parsed, bad_timestamp=F.isnotnull("typed_date") & F.isnull("rental_date")
    )
    return insert_returning(
        tables["rental"], validated, "rental_id", ["request_id"], F.col("status") == OK
    )


def _add_rentals(tables: Source, change: Transaction) -> None:
    is_accepted = F.col("status") == OK
    change.append_split(
        build_rental_responses(tables),
        is_accepted,
        into="new_rental",
        otherwise="quarantine_rental_request",
    )


def _validate_rental_requests(source: Source) -> DataFrame:
    requests = source.calls(RENT, *_FOREIGN_KEYS)
    enriched = skew_aware_join(
        requests, _get_inventory_status(source), ["inventory_id"]
    )
    enriched = with_exists_flag(
        enriched, source["rental_customer"], "customer_id", "is_customer"
    )
    enriched = with_exists_flag(enriched, source["staff"], "staff_id", "is_staff")
    return enriched.selectExpr(
        *requests.columns,
        "is_stocked IS NULL AS unknown_copy",
        "NOT is_customer AS unknown_customer",
        "NOT is_staff AS unknown_staff",
        "is_out IS NOT NULL AS copy_out",
        "coalesce(first_request < request_id, false) AS asked_before",
    )


def _get_inventory_status(source: Source) -> DataFrame:
    """Return the status of each copy. Unions three tables and aggregates them in one shuffle to avoid three joins."""
    inventory = source["inventory"].selectExpr("inventory_id", "true AS is_stocked")
    open_rentals = (
        source["rental"]
        .filter("return_date IS NULL")
        .selectExpr("inventory_id", "true AS is_out")
    )
    requests = (
        source["desk_request"]
        .filter(F.col("request_type") == RENT)
        .select("inventory_id", "request_id")
    )
    return (
        inventory.unionByName(open_rentals, allowMissingColumns=True)
        .unionByName(requests, allowMissingColumns=True)
        .groupBy("inventory_id")
        .agg(
            F.max("is_stocked").alias("is_stocked"),
            F.max("is_out").alias("is_out"),
            F.min("request_id").alias("first_request"),
        )
    )

"""Process rental returns.

An open rental is *closed* by its first return request whose fee fits in ``AMOUNT_TYPE``. A request whose
fee overflows is rejected and leaves the rental open for a later one. Once each rental's closing request
is known, all other responses can be derived from it, so no sequential replay is needed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.desk.books import OperationalStore
from reelmart.functions.money import AMOUNT_TYPE, overflows
from reelmart.operators.changes import update_by_key
from reelmart.operators.guards import OK, raise_on_status, with_rejection_status
from reelmart.operators.lookups import skew_aware_join
from reelmart.operators.ranking import first_per_key
from reelmart.plans.pricing import with_late_fee, with_rental_rate
from reelmart.sources.operational import Source
from reelmart.sources.schemas import RETURN
from reelmart.sources.table_store import Transaction

# A rental created by the same log stores its request id in ``opened_by`` and is not visible to earlier requests.
_OPENED_BEFORE_REQUEST = "opened_by IS NULL OR opened_by < request_id"


def process_returns(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Close rentals, update inventory timestamps, and report the status and late fee of each return request.

    With ``strict``, a duplicate return or a fee overflow fails the batch without committing any changes.
    """

    def apply_returns(tables: Source, change: Transaction) -> None:
        closures = change.append_and_read("closing", get_rental_closures(tables))
        responses = change.append_and_read(
            "return_answer", build_return_responses(tables, closures)
        )
        if strict:
            raise_on_status(
                responses, ["already_returned", "fee_overflow"], "request_id"
            )
        change.replace("rental", with_return_dates(tables["rental"], closures))
        change.replace(
            "inventory", with_inventory_last_update(tables["inventory"], closures)
        )

    op_store = OperationalStore(
        spark, source_dir, target_dir, "process_returns", [RETURN]
    )
    op_store.apply("returns", apply_returns)
    return op_store.store.read("return_answer")


def stamp_returned_copies(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write the inventory with each copy's ``last_update`` set to the time of its last accepted return."""
    source = Source(spark, source_dir)
    target = source.open_target(target_dir)
    with target.transaction() as change:
        change.replace(
            "inventory",
            with_inventory_last_update(
                source["inventory"], get_rental_closures(source)
            ),
        )
    return target.read("inventory")


def get_rental_closures(tables: Source) -> DataFrame:
    """Return one row per rental closed by a return request, with that request's id, timestamp and fee."""
    requests = tables.calls(RETURN, "rental_id", "called_at")
    open_rentals = _read_rentals(tables).filter("return_date IS NULL")
    attempts = skew_aware_join(requests, open_rentals, ["rental_id"], "inner").filter(
        _OPENED_BEFORE_REQUEST
    )
    return select_first_valid_returns(with_rental_rate(tables, attempts))


def select_first_valid_returns(attempts: DataFrame) -> DataFrame:
    """Select the first valid return per rental from requests already joined to their open rental and its rate."""
    valid_returns = with_late_fee(attempts, "called_at").filter(~overflows("fee"))
    return first_per_key(valid_returns, ["rental_id"], ["request_id"]).selectExpr(
        "rental_id",
        "request_id",
        "called_at AS return_date",
        "inventory_id",
        "customer_id",
        "staff_id",
        "rental_date",
        "days_late",
        f"CAST(fee AS {AMOUNT_TYPE}) AS fee",
    )


def build_return_responses(tables: Source, closures: DataFrame) -> DataFrame:
    """Build one row per return request with its ``status``, plus ``days_late`` and ``fee`` if it was accepted."""
    rentals = _read_rentals(tables).selectExpr(
        "rental_id", "opened_by", "return_date IS NOT NULL AS was_returned"
    )
    outcomes = closures.selectExpr(
        "rental_id", "request_id AS closed_by", "days_late", "fee"
    )
    requests = skew_aware_join(
        tables.calls(RETURN, "rental_id"), rentals, ["rental_id"]
    ).join(outcomes, "rental_id", "left")
    responses = with_rejection_status(
        requests,
        unknown_rental=F.expr(
            f"was_returned IS NULL OR NOT ({_OPENED_BEFORE_REQUEST})"
        ),
        already_returned=F.expr("was_returned OR closed_by < request_id"),
        # A fee overflow is the only reason a request can fail to close a rental that was still open.
        fee_overflow=F.expr("closed_by IS NULL OR closed_by > request_id"),
    )
    fee_columns = (
        F.when(F.col("status") == OK, F.col(name)).alias(name)
        for name in ("days_late", "fee")
    )
    return responses.select("request_id", "rental_id", "status", *fee_columns)


def with_return_dates(rental: DataFrame, closures: DataFrame) -> DataFrame:
    return update_by_key(
        rental, closures.select("rental_id", "return_date"), ["rental_id"]
    )


def with_inventory_last_update(inventory: DataFrame, closures: DataFrame) -> DataFrame:
    """Set each copy's ``last_update`` from the last request applied, even if its timestamp is not the latest."""
    updates = closures.groupBy("inventory_id").agg(
        F.max_by("return_date", "request_id").alias("last_update")
    )
    return update_by_key(inventory, updates, ["inventory_id"])


def _read_rentals(tables: Source) -> DataFrame:
    rental = tables["rental"]
    return (
        rental
        if "opened_by" in rental.columns
        else rental.withColumn("opened_by", F.lit(None).cast("bigint"))
    )

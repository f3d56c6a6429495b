"""Replay a request log that contains multiple request types.

Only rentals and returns depend on each other: a return may reference a rental created by an earlier request.
New rentals are therefore assigned ids first, and each records the id of the request that created it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.access.privileges import with_permission
from reelmart.desk.books import OperationalStore
from reelmart.desk.fees import build_fee_payments, delete_replayed_sales
from reelmart.desk.rentals import build_rental_responses
from reelmart.desk.returns import (
    get_rental_closures,
    build_return_responses,
    with_return_dates,
    with_inventory_last_update,
)
from reelmart.desk.search import get_search_results
from reelmart.desk.signups import add_customers
from reelmart.functions.money import AMOUNT_TYPE, sum_amounts, sum_totals
from reelmart.functions.timestamps import TimestampLike, resolve_job_timestamp
from reelmart.operators.changes import project_to_schema
from reelmart.operators.guards import OK, with_rejection_status
from reelmart.operators.lookups import skew_aware_join
from reelmart.sources.literals import create_literal_df
from reelmart.sources.operational import Source
from reelmart.sources.schemas import RENT, RETURN, SEARCH, SIGN_UP
from reelmart.sources.scratch import materialize_and_measure
from reelmart.sources.table_store import Transaction
from reelmart.warehouse.layouts import SNOWFLAKE
from reelmart.warehouse.tables import Warehouse, open_warehouse

_RESPONSE_COLUMNS = {
    "request_id": "bigint",
    "request_type": "string",
    "status": "string",
    "customer_id": "bigint",
    "rental_id": "bigint",
    "fee": AMOUNT_TYPE,
    "matches": "bigint",
}


def merge_rental_changes(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    through: int | None = None,
) -> DataFrame:
    """Merge the logged rentals and returns into a new version of the rental table, and return it.

    ``through`` is the last ``request_id`` to apply; a later run resumes from there.
    """

    def merge(tables: Source, change: Transaction) -> None:
        tables = _with_new_rentals(tables, build_rental_responses(tables))
        _close_rentals(tables, change, get_rental_closures(tables))

    op_store = OperationalStore(
        spark, source_dir, target_dir, "merge_rental_changes", [RENT, RETURN], through
    )
    op_store.apply("rentals_and_returns", merge)
    return op_store.store.read("rental").drop("last_update")


def apply_authorized_requests(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    through: int | None = None,
    as_of: TimestampLike = "now",
) -> DataFrame:
    """Apply all authorized requests in the log, write the changed tables, and return one response per request.

    ``status`` is ``denied``, ``not_applied`` for an authorized request outside the four supported types,
    or the status set by its handler. A response includes the new ``customer_id`` for a sign-up, the new
    ``rental_id`` for a rental, ``rental_id`` and ``fee`` for a return, and the number of ``matches`` for a search.

    The four steps are committed sequentially. An interrupted run resumes at the unfinished step and
    reuses the authorization decisions made before the interruption.
    """
    op_store = OperationalStore(
        spark, source_dir, target_dir, "apply_authorized_requests", through=through
    )
    permitted_requests = _apply_permitted_changes(
        op_store, resolve_job_timestamp(spark, as_of)
    )
    op_store.apply("searches", _process_searches, permitted_requests)
    skipped_requests = op_store.store.read("skipped_request").select(
        "request_id", "request_type", "status"
    )
    return op_store.store.read("answer").unionByName(
        skipped_requests, allowMissingColumns=True
    )


def desk_to_sales(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    warehouse_dir: str | None = None,
    as_of: TimestampLike = "now",
) -> DataFrame:
    """Apply authorized requests, post their late fees, load the snowflake schema, and report daily revenue.

    ``fee_total`` is the part of a day's ``total`` from fees posted by this job, and ``new_rental_total`` the part
    from rentals it added. The warehouse is stored under ``target_dir`` unless ``warehouse_dir`` is set.
    """
    op_store = OperationalStore(
        spark, source_dir, target_dir, "desk_to_sales", [SIGN_UP, RENT, RETURN]
    )
    _apply_permitted_changes(op_store, resolve_job_timestamp(spark, as_of))
    op_store.apply(
        "fees",
        lambda _, change: change.replace(
            "new_payment", build_fee_payments(change.read("closing"))
        ),
    )
    new_rental_ids = (
        op_store.store.read("answer")
        .filter(f"request_type = '{RENT}' AND status = '{OK}'")
        .select("rental_id")
    )
    _, warehouse = open_warehouse(
        spark,
        source_dir,
        warehouse_dir or f"{op_store.store.location}/warehouse",
        SNOWFLAKE,
    )
    delete_replayed_sales(
        op_store,
        warehouse,
        new_rental_ids.union(op_store.store.read("closing").select("rental_id")),
    )
    warehouse.load(Source(spark, op_store.store.location))
    return _aggregate_daily_revenue(
        warehouse, op_store.store.read("new_payment"), new_rental_ids
    )


def _apply_permitted_changes(op_store: OperationalStore, now: Column) -> DataFrame:
    """Check permissions, apply the permitted sign-ups, rentals and returns, and return the permitted requests."""
    op_store.apply("permissions", _authorize)
    permitted_requests = op_store.store.read("permitted_request")
    op_store.apply(
        "sign_ups",
        lambda tables, change: _process_sign_ups(tables, change, now),
        permitted_requests,
    )
    op_store.apply(
        "rentals_and_returns", _process_rentals_and_returns, permitted_requests
    )
    return permitted_requests


def _aggregate_daily_revenue(
    warehouse: Warehouse, fees: DataFrame, new_rental_ids: DataFrame
) -> DataFrame:
    grouped_facts = warehouse.read("fact_rental").groupBy("time_id")
    return (
        grouped_facts.agg(
            F.count("*").alias("payments"), sum_amounts("amount").alias("total")
        )
        .join(warehouse.read("dim_time"), "time_id")
        .join(
            fees.selectExpr("rental_id AS time_id", "amount AS fee"), "time_id", "left"
        )
        .join(
            new_rental_ids.selectExpr("rental_id AS time_id", "true AS is_new"),
            "time_id",
            "left",
        )
        .groupBy("return_day", "month")
        .agg(
            F.sum("payments").alias("payments"),
            sum_totals("total").alias("total"),
            sum_amounts("fee").alias("fee_total"),
            sum_totals(F.when(F.col("is_new"), F.col("total"))).alias(
                "new_rental_total"
            ),
        )
    )


def _authorize(tables: Source, change: Transaction) -> None:
    # The journal stores each request once. Only requests with a null id can be duplicated by a later run.
    request_log = tables["desk_request"]
    deduplicated = request_log.filter("request_id IS NOT NULL").unionByName(
        request_log.filter("request_id IS NULL").distinct()
    )
    requests = with_rejection_status(
        with_permission(deduplicated, tables["access_rule"]),
        denied=~F.col("permitted"),
        not_applied=~F.col("request_type").isin(SIGN_UP, RENT, RETURN, SEARCH),
    ).drop("permitted")
    change.append_split(
        requests,
        F.col("status") == OK,
        into="permitted_request",
        otherwise="skipped_request",
        sort_by=["request_type"],
    )


def _process_sign_ups(tables: Source, change: Transaction, now: Column) -> None:
    accounts = add_customers(tables, change, now)
    change.append(
        "answer", _to_responses(SIGN_UP, accounts.select("request_id", "customer_id"))
    )


def _process_rentals_and_returns(tables: Source, change: Transaction) -> None:
    # A single scan finds the open rentals (the only ones that can be closed) and the max id for assigning new ids.
    open_rentals, max_rental_id = materialize_and_measure(
        tables["rental"], F.max("rental_id"), keep=F.isnull("return_date")
    )
    rental_responses = build_rental_responses(
        tables.with_tables(
            rental=create_literal_df(
                tables.spark, [(max_rental_id,)], "rental_id bigint"
            )
        )
    )
    open_rental_source = _with_new_rentals(
        tables.with_tables(rental=open_rentals), rental_responses
    )
    tables = _with_new_rentals(tables, rental_responses)
    closures = _close_rentals(tables, change, get_rental_closures(open_rental_source))
    change.replace(
        "inventory", with_inventory_last_update(tables["inventory"], closures)
    )
    responses = _to_responses(
        RENT, rental_responses.select("request_id", "status", "rental_id")
    )
    change.append(
        "answer",
        responses.unionByName(
            _to_responses(RETURN, build_return_responses(tables, closures))
        ),
    )


def _process_searches(tables: Source, change: Transaction) -> None:
    results = change.append_and_read("search_result", get_search_results(tables))
    match_counts = results.groupBy("search_text").agg(F.count("*").alias("matches"))
    requests = skew_aware_join(
        tables.calls(SEARCH, "search_text"), match_counts, ["search_text"]
    ).fillna({"matches": 0})
    change.append("answer", _to_responses(SEARCH, requests))


def _with_new_rentals(tables: Source, rental_responses: DataFrame) -> Source:
    rental = tables["rental"]
    new_rentals = rental_responses.filter(F.col("status") == OK).select(
        *rental.columns, F.col("request_id").alias("opened_by")
    )
    return tables.with_tables(
        rental=rental.unionByName(new_rentals, allowMissingColumns=True)
    )


def _close_rentals(
    tables: Source, change: Transaction, closures: DataFrame
) -> DataFrame:
    stored_closures = change.append_and_read("closing", closures)
    change.replace(
        "rental", with_return_dates(tables["rental"].drop("opened_by"), stored_closures)
    )
    return stored_closures


def _to_responses(request_type: str, df: DataFrame) -> DataFrame:
    """Project the results for one request type to the common response schema."""
    defaults = {"request_type": request_type, "status": OK}
    missing_columns = {
        name: F.lit(defaults.get(name))
        for name in _RESPONSE_COLUMNS
        if name not in df.columns
    }
    return project_to_schema(df.withColumns(missing_columns), _RESPONSE_COLUMNS)

"""Calculate late fees, post them as payments, and load them into the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.desk.books import OperationalStore
from reelmart.desk.returns import get_rental_closures, with_return_dates
from reelmart.functions.fees import GRACE_DAYS, due_at
from reelmart.functions.money import AMOUNT_TYPE, sum_amounts, sum_totals
from reelmart.functions.timestamps import elapsed_days
from reelmart.plans.pricing import with_late_fee, with_rental_rate
from reelmart.plans.sales import join_rental_facts
from reelmart.sources.operational import Source
from reelmart.sources.schemas import RETURN
from reelmart.sources.table_store import Transaction
from reelmart.warehouse.layouts import SNOWFLAKE
from reelmart.warehouse.refreshes import SALES_TABLES
from reelmart.warehouse.tables import Warehouse, open_warehouse


def late_fees(
    spark: SparkSession, source_dir: str, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Calculate each returned rental's late fee. The fee is null if it exceeds 999.99 or the rate is missing."""
    source = Source(spark, source_dir)
    returned_rentals = source["rental"].filter("return_date IS NOT NULL")
    return with_late_fee(
        with_rental_rate(source, returned_rentals), "return_date", grace_days
    ).select(
        "rental_id",
        due_at("rental_date", grace_days).alias("due_at"),
        elapsed_days("rental_date", "return_date").alias("rental_days"),
        "days_late",
        F.col("fee").try_cast(AMOUNT_TYPE).alias("fee"),
    )


def late_fee_payments(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Post a fee payment for each pending late return, and return the posted payments."""

    def post_fees(tables: Source, txn: Transaction) -> None:
        # This job does not update the rental table, so use its own closing table to exclude closed rentals.
        if txn.exists("closing"):
            remaining_rentals = tables["rental"].join(
                txn.read("closing"), "rental_id", "left_anti"
            )
            tables = tables.with_tables(rental=remaining_rentals)
        _write_fee_payments(
            tables, txn, txn.append_and_read("closing", get_rental_closures(tables))
        )

    operational_store = OperationalStore(
        spark, source_dir, target_dir, "late_fee_payments", [RETURN]
    )
    operational_store.apply("fees", post_fees)
    return build_fee_payments(operational_store.store.read("closing"))


def returns_to_sales(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Process pending returns, post their fees, load them into the snowflake schema, and report the new revenue.

    The warehouse is stored under ``target_dir`` unless ``warehouse_dir`` is set.
    """

    def close_rentals_and_post_fees(tables: Source, txn: Transaction) -> None:
        closures = txn.append_and_read("closing", get_rental_closures(tables))
        txn.replace("rental", with_return_dates(tables["rental"], closures))
        _write_fee_payments(tables, txn, closures)

    operational_store = OperationalStore(
        spark, source_dir, target_dir, "returns_to_sales", [RETURN]
    )
    operational_store.apply("returns", close_rentals_and_post_fees)
    closures_source = operational_store.current().with_tables(
        rental=operational_store.store.read("closing")
    )
    _, warehouse = open_warehouse(
        spark,
        source_dir,
        warehouse_dir or f"{operational_store.store.location}/warehouse",
        SNOWFLAKE,
    )
    delete_replayed_sales(operational_store, warehouse, closures_source["rental"])
    warehouse.refresh(closures_source, *SALES_TABLES)
    return _aggregate_return_revenue(closures_source, warehouse.read("fact_rental"))


def build_fee_payments(closures: DataFrame) -> DataFrame:
    """Build a payment row for each rental closure with a positive fee."""
    return closures.filter("fee > 0").selectExpr(
        "rental_id", "customer_id", "fee AS amount", "return_date AS payment_date"
    )


def delete_replayed_sales(
    operational_store: OperationalStore, warehouse: Warehouse, rentals: DataFrame
) -> None:
    """Delete ``rentals`` from the warehouse after an operational store replay, so that they are reloaded."""
    replay_count_key = f"replays of {operational_store.store.location}"
    if warehouse.store.marks.get(replay_count_key, 0) != operational_store.replays:
        with warehouse.store.transaction() as txn:
            warehouse.withdraw(txn, rentals)
            txn.marks[replay_count_key] = operational_store.replays


def _write_fee_payments(tables: Source, txn: Transaction, closures: DataFrame) -> None:
    """Append fees to the payment table. The first run also copies the existing payments from the source."""
    fees = build_fee_payments(closures)
    txn.append(
        "payment",
        fees if txn.exists("payment") else tables["payment"].unionByName(fees),
    )


def _aggregate_return_revenue(
    closures_source: Source, fact_rental: DataFrame
) -> DataFrame:
    revenue = fact_rental.groupBy("rental_id").agg(sum_amounts("amount").alias("total"))
    return (
        join_rental_facts(
            closures_source, closures_source["rental"].select("rental_id", "fee")
        )
        .join(revenue, "rental_id", "left")
        .groupBy("store_id", "return_day")
        .agg(
            F.count("*").alias("returns_closed"),
            sum_amounts(F.when(F.col("fee") > 0, F.col("fee"))).alias("fee_total"),
            sum_totals("total").alias("total"),
        )
    )

"""Streaming jobs for the warehouse and the daily sales report. Non-streamed tables are treated as static."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.money import sum_amounts, sum_totals
from reelmart.operators.changes import insert_missing
from reelmart.operators.multisets import count_copies, find_missing_copies
from reelmart.operators.ranges import compute_id_ranges, build_range_filter
from reelmart.plans.sales import SALE_SOURCES, sale_eligible_rentals
from reelmart.sources.operational import Source
from reelmart.sources.table_store import TableStore, Transaction
from reelmart.streaming.feed import run_micro_batches
from reelmart.streaming.monthly import MonthlyTable
from reelmart.streaming.standing import RentalLookup
from reelmart.warehouse.layouts import LAYOUTS, SNOWFLAKE, STAR
from reelmart.warehouse.tables import FACT_WRITER_KEY, open_warehouse


def stream_dim_time(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    layout: str = "snowflake",
) -> DataFrame:
    """Stream incoming rentals into the time dimension, skipping those without a return date."""
    source, warehouse = open_warehouse(
        spark, source_dir, warehouse_dir, LAYOUTS[layout]
    )

    def append_time_rows(rentals: DataFrame, txn: Transaction) -> None:
        existing = warehouse.read("dim_time").filter(
            build_range_filter("time_id", compute_id_ranges(rentals, "rental_id"))
        )
        new_rows = warehouse.layout["dim_time"].new_rows(
            source.with_tables(rental=rentals), existing
        )
        warehouse.append(txn, "dim_time", new_rows, warehouse.next_run())

    returned_rentals = (
        source.stream("rental", files_per_batch)
        .select("rental_id", "return_date")
        .dropna()
    )
    run_micro_batches(
        returned_rentals, warehouse.store, "stream_dim_time", append_time_rows, every
    )
    return warehouse.read("dim_time")


def stream_snowflake_fact(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream incoming payments into the payment-grain fact table with exactly-once semantics.

    Payments have no unique key. While the stream is the fact table's only writer, every incoming payment is new.
    Once a batch job has also written to it, a payment may already be loaded. From then on, the stream compares
    source and fact payment counts for each micro-batch's rentals and appends the difference.
    """
    source, warehouse = open_warehouse(spark, source_dir, warehouse_dir, SNOWFLAKE)
    rental_lookup = _build_eligible_rental_lookup(source, warehouse.store)

    def append_fact_rows(payments: DataFrame, txn: Transaction) -> None:
        is_only_writer = txn.marks.get(FACT_WRITER_KEY, "stream") == "stream"
        if is_only_writer:
            missing = count_copies(payments)
        else:
            range_filter = build_range_filter(
                "rental_id", compute_id_ranges(payments, "rental_id")
            )
            source_payments = (
                Source(spark, source_dir)["payment"]
                .filter(range_filter)
                .select(*payments.columns)
                .dropna()
            )
            missing = find_missing_copies(
                warehouse.read("fact_rental").filter(range_filter), source_payments
            )
        warehouse.append(
            txn,
            "fact_rental",
            missing.join(rental_lookup.near(payments), "rental_id"),
            warehouse.next_run(),
        )
        if is_only_writer:
            txn.marks[FACT_WRITER_KEY] = "stream"

    run_micro_batches(
        _stream_payment_amounts(source, files_per_batch),
        warehouse.store,
        "stream_fact",
        append_fact_rows,
        every,
    )
    return warehouse.read("fact_rental")


def stream_star_fact(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream the rental-grain fact table, keeping the minimum amount from each rental's first batch of payments."""
    source, warehouse = open_warehouse(spark, source_dir, warehouse_dir, STAR)
    rental_lookup = _build_eligible_rental_lookup(source, warehouse.store)

    def append_fact_rows(payments: DataFrame, txn: Transaction) -> None:
        existing = warehouse.read("fact_rental").filter(
            build_range_filter("rental_id", compute_id_ranges(payments, "rental_id"))
        )
        min_amounts = payments.groupBy("rental_id").agg(F.min("amount").alias("amount"))
        new_rows = insert_missing(existing, min_amounts, ["rental_id"]).join(
            rental_lookup.near(payments), "rental_id"
        )
        warehouse.append(txn, "fact_rental", new_rows, warehouse.next_run())

    run_micro_batches(
        _stream_payment_amounts(source, files_per_batch),
        warehouse.store,
        "stream_fact",
        append_fact_rows,
        every,
    )
    return warehouse.read("fact_rental")


def stream_sales_by_day(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the daily sales report. Payments update their return day even if they arrive months late."""
    source = Source(spark, source_dir)
    schema = "return_day date, month int, payments bigint, total decimal(18,2)"
    report = MonthlyTable(
        source.open_target(target_dir), "sales_by_day", schema, time="return_day"
    )
    rental_lookup = _build_eligible_rental_lookup(source, report.store)

    def aggregate_by_day(df: DataFrame) -> DataFrame:
        totals = F.sum("payments").alias("payments"), sum_totals("total").alias("total")
        return df.groupBy("return_day", "month").agg(*totals)

    def upsert_daily_totals(payments: DataFrame, txn: Transaction) -> None:
        rental_totals = payments.groupBy("rental_id").agg(
            F.count("*").alias("payments"), sum_amounts("amount").alias("total")
        )
        report.upsert(
            txn,
            aggregate_by_day(
                rental_totals.join(rental_lookup.near(payments), "rental_id")
            ),
            aggregate_by_day,
        )

    run_micro_batches(
        _stream_payment_amounts(source, files_per_batch),
        report.store,
        "stream_sales_by_day",
        upsert_daily_totals,
        every,
    )
    return report.read()


def _stream_payment_amounts(source: Source, files_per_batch: int | None) -> DataFrame:
    return (
        source.stream("payment", files_per_batch).select("rental_id", "amount").dropna()
    )


def _build_eligible_rental_lookup(source: Source, store: TableStore) -> RentalLookup:
    return RentalLookup(
        source, store, "saleable_rental", sale_eligible_rentals(source), SALE_SOURCES
    )

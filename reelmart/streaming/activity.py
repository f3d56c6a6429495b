"""Streaming jobs for desk activity: returns, request counts, unpaid rentals and customer visits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.desk.returns import select_first_valid_returns
from reelmart.functions.timestamps import calendar_date, hour_start
from reelmart.operators.changes import insert_missing
from reelmart.operators.lookups import skew_aware_join
from reelmart.operators.ranges import compute_id_ranges, build_range_filter
from reelmart.operators.ranking import first_per_key
from reelmart.operators.sessions import merge_sessions, sessionize
from reelmart.plans.pricing import with_rental_rate
from reelmart.sources.operational import Source
from reelmart.sources.schemas import RETURN
from reelmart.sources.table_store import Transaction
from reelmart.streaming.feed import run_micro_batches
from reelmart.streaming.monthly import MonthlyTable, month_key
from reelmart.streaming.standing import RentalLookup

VISIT_GAP_SECONDS = 30 * 60


def stream_returns(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Close rentals from incoming return requests. A late request with a lower id supersedes the stored return."""
    source = Source(spark, source_dir)
    columns = ("rental_id", "request_id", "return_date", "fee", "rental_date")
    schema = """rental_id bigint, request_id bigint, return_date timestamp_ntz, fee decimal(5,2),
        rental_date timestamp_ntz"""
    # Partition by rental month, which is immutable, whereas the return month can change.
    closed_table = MonthlyTable(
        source.open_target(target_dir), "closed_rental", schema, time="rental_date"
    )
    open_rentals = with_rental_rate(
        source, source["rental"].filter("return_date IS NULL")
    )
    lookup = RentalLookup(
        source,
        closed_table.store,
        "open_rental",
        open_rentals,
        ["rental", "inventory", "film"],
    )

    def upsert_returns(batch_df: DataFrame, txn: Transaction) -> None:
        returns = select_first_valid_returns(
            skew_aware_join(batch_df, lookup.near(batch_df), ["rental_id"], "inner")
        ).select(*columns)
        closed_table.upsert(
            txn, returns, lambda df: first_per_key(df, ["rental_id"], ["request_id"])
        )

    request_log = source.stream("desk_request", files_per_batch).filter(
        F.col("request_type") == RETURN
    )
    return_requests = request_log.select("request_id", "rental_id", "called_at")
    run_micro_batches(
        return_requests, closed_table.store, "stream_returns", upsert_returns, every
    )
    return closed_table.read().drop("rental_date")


def stream_request_counts(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count desk requests by hour and type, deduplicating redeliveries however late they arrive."""
    source = Source(spark, source_dir)
    store = source.open_target(target_dir)
    schema = """hour_start timestamp_ntz, request_type string, requests bigint,
        first_called_at timestamp_ntz, last_called_at timestamp_ntz"""
    counts_table = MonthlyTable(store, "request_count", schema, time="hour_start")

    def upsert_counts(batch_df: DataFrame, txn: Transaction) -> None:
        new_requests = batch_df.distinct()
        if store.exists("seen_request"):
            seen_requests = store.read("seen_request").filter(
                build_range_filter(
                    "request_id", compute_id_ranges(batch_df, "request_id")
                )
            )
            new_requests = insert_missing(seen_requests, new_requests, ["request_id"])
        increments = txn.append_and_read("seen_request", new_requests).select(
            hour_start("called_at").alias("hour_start"),
            F.coalesce("request_type", F.lit("unknown")).alias("request_type"),
            F.lit(1).alias("requests"),
            F.col("called_at").alias("first_called_at"),
            F.col("called_at").alias("last_called_at"),
        )
        counts_table.upsert(txn, _merge_hourly_counts(increments), _merge_hourly_counts)

    request_log = source.stream("desk_request", files_per_batch).select(
        "request_id", "request_type", "called_at"
    )
    run_micro_batches(request_log, store, "stream_request_counts", upsert_counts, every)
    return counts_table.read()


def stream_unpaid_rentals(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a table of rentals not paid within 24 hours. Rentals and payments may arrive in any order.

    A rental is added as soon as it arrives without a matching payment, and is removed when one arrives.
    """
    source = Source(spark, source_dir)
    store = source.open_target(target_dir)
    schema = "rental_id bigint, customer_id bigint, rental_date timestamp_ntz"
    unpaid_table = MonthlyTable(store, "unpaid_rental", schema, time="rental_date")

    def reconcile_payments(batch_df: DataFrame, txn: Transaction) -> None:
        rentals = batch_df.filter("rental_date IS NOT NULL").drop("payment_date")
        is_first_batch = not store.exists("paid_day")
        payment_bounds = txn.append_and_read(
            "paid_day", _daily_payment_bounds(batch_df)
        )
        periods = []
        if not is_first_batch:
            # Earlier payments may settle new rentals, and new payments may settle stored unpaid rentals.
            range_filter = build_range_filter(
                "rental_id", compute_id_ranges(rentals, "rental_id")
            )
            payment_bounds = payment_bounds.unionByName(
                store.read("paid_day").filter(range_filter)
            )
            periods = _affected_rental_periods(batch_df)
        unpaid_table.rewrite(
            txn,
            periods,
            _filter_unpaid_rentals(
                unpaid_table.read(periods).unionByName(rentals), payment_bounds
            ),
        )

    rental_stream = source.stream("rental", files_per_batch).filter(
        "rental_date IS NOT NULL"
    )
    payment_stream = source.stream("payment", files_per_batch).filter(
        "rental_id IS NOT NULL AND amount > 0"
    )
    event_stream = rental_stream.select(
        "rental_id", "customer_id", "rental_date"
    ).unionByName(
        payment_stream.select("rental_id", "payment_date"), allowMissingColumns=True
    )
    run_micro_batches(
        event_stream, store, "stream_unpaid_rentals", reconcile_payments, every
    )
    return unpaid_table.read()


def stream_customer_visits(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Sessionize rentals into visits with a 30-minute inactivity gap. A late rental can merge two visits."""
    source = Source(spark, source_dir)
    schema = "customer_id bigint, visit_start timestamp_ntz, visit_end timestamp_ntz, rentals bigint"
    visits_table = MonthlyTable(
        source.open_target(target_dir), "visit", schema, time="visit_end"
    )

    def update_visits(batch_df: DataFrame, txn: Transaction) -> None:
        sessions = sessionize(
            batch_df, ["customer_id"], "rental_date", VISIT_GAP_SECONDS
        )
        periods = _affected_visit_periods(visits_table, batch_df)
        if periods:
            existing_sessions = visits_table.read(periods).toDF(*sessions.columns)
            sessions = merge_sessions(
                existing_sessions.unionByName(sessions),
                ["customer_id"],
                VISIT_GAP_SECONDS,
            )
        visits_table.rewrite(
            txn,
            periods,
            sessions.toDF("customer_id", "visit_start", "visit_end", "rentals"),
        )

    rental_stream = (
        source.stream("rental", files_per_batch)
        .select("customer_id", "rental_date")
        .dropna()
    )
    run_micro_batches(
        rental_stream,
        visits_table.store,
        "stream_customer_visits",
        update_visits,
        every,
    )
    return visits_table.read()


def _merge_hourly_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("hour_start", "request_type").agg(
        F.sum("requests").alias("requests"),
        F.min("first_called_at").alias("first_called_at"),
        F.max("last_called_at").alias("last_called_at"),
    )


def _daily_payment_bounds(events: DataFrame) -> DataFrame:
    """Return the first and last payment timestamps per rental and day.

    A 24-hour window spans the end of one day and the start of the next, so if it contains any payment, it
    contains one of these. This bounds the state per rental and day, regardless of the number of payments.
    """
    payments = events.filter("payment_date IS NOT NULL")
    grouped = payments.groupBy("rental_id", calendar_date("payment_date").alias("day"))
    return grouped.agg(
        F.min("payment_date").alias("first_at"), F.max("payment_date").alias("last_at")
    ).drop("day")


def _filter_unpaid_rentals(rentals: DataFrame, payment_bounds: DataFrame) -> DataFrame:
    within_window = "BETWEEN rental_date AND rental_date + INTERVAL 24 HOURS"
    join_condition = F.expr(
        f"paid_id = rental_id AND (first_at {within_window} OR last_at {within_window})"
    )
    return rentals.join(
        payment_bounds.withColumnRenamed("rental_id", "paid_id"),
        join_condition,
        "left_anti",
    )


def _affected_rental_periods(events: DataFrame) -> list[int]:
    """Return the months of incoming rentals and of rentals that incoming payments may settle."""
    day_before = F.expr("payment_date - INTERVAL 24 HOURS")
    months = F.array(
        month_key("rental_date"), month_key("payment_date"), month_key(day_before)
    )
    return (
        events.select(F.explode(months).alias("month"))
        .agg(F.collect_set("month"))
        .first()[0]
    )


def _affected_visit_periods(
    visits_table: MonthlyTable, rentals: DataFrame
) -> list[int]:
    """Return the months of ``rentals`` and the end months of stored visits that they may extend.

    A visit can end in a later month. The time filter is pushed down to the scan, so Parquet statistics allow
    the files of unrelated months to be skipped.
    """
    if not visits_table.periods():
        return []
    gap = F.make_dt_interval(secs=F.lit(VISIT_GAP_SECONDS))
    bounds = (F.min("rental_date") - gap).cast("string"), (
        F.max("rental_date") + gap
    ).cast("string")
    # Only one row per month is collected to the driver.
    ranges = rentals.groupBy(month_key("rental_date")).agg(*bounds).collect()
    overlap_predicates = (
        f"visit_end >= TIMESTAMP_NTZ '{low}' AND visit_start <= TIMESTAMP_NTZ '{high}'"
        for _, low, high in ranges
    )
    overlapping_visits = visits_table.read().filter(
        " OR ".join(overlap_predicates) or "false"
    )
    candidates = overlapping_visits.join(
        rentals.select("customer_id").distinct(), "customer_id", "left_semi"
    )
    return sorted(
        {
            *(month for month, *_ in ranges),
            *candidates.agg(F.collect_set(month_key("visit_end"))).first()[0],
        }
    )

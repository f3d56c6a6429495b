"""Incremental refresh of the time dimension and the fact table.

Each refresh checkpoints its source files and cutoff. The next one reads only unprocessed data and pending payments
that did not yet qualify as sales. Event dates never determine what is new, so late-arriving rows are not dropped.
All payments are reconciled with the full fact table only if a processed file changed or another job wrote to the table.
"""

import json
from datetime import datetime
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.timestamps import TimestampLike, timestamp_literal
from reelmart.operators.changes import insert_missing
from reelmart.operators.multisets import count_copies, find_missing_copies
from reelmart.operators.ranges import compute_id_ranges, build_range_filter
from reelmart.plans.sales import SALE_SOURCES, join_rental_facts
from reelmart.sources.files import FileVersion
from reelmart.sources.operational import Source
from reelmart.sources.schemas import WRITE_TIME_COLUMNS
from reelmart.sources.scratch import materialize
from reelmart.warehouse.tables import FACT_WRITER_KEY, Warehouse

PENDING_PAYMENT_TABLE = "waiting_payment"


class _Checkpoint(NamedTuple):
    files: set[FileVersion]
    cutoff: datetime | None


def refresh_sales(
    source: Source, warehouse: Warehouse, cutoff: TimestampLike | None = None
) -> None:
    """Refresh from rows written before ``cutoff``, or all rows if it is ``None``. Skip cutoffs already processed."""
    cutoff = None if cutoff is None else datetime.fromisoformat(str(cutoff))
    files = source.files("payment", *SALE_SOURCES)
    checkpoint = _read_checkpoint(warehouse)
    if checkpoint and (source.versions or not checkpoint.files <= files):
        checkpoint = None
    if checkpoint and (
        checkpoint == (files, cutoff)
        or cutoff
        and (checkpoint.cutoff is None or cutoff <= checkpoint.cutoff)
    ):
        return
    run_id = warehouse.next_run()
    with warehouse.store.transaction() as txn:
        warehouse.append(
            txn,
            "dim_time",
            _get_new_time_rows(source.before(cutoff), warehouse, checkpoint),
            run_id,
        )
    with warehouse.store.transaction() as txn:
        new_rows = warehouse.as_stored(
            "fact_rental",
            _get_new_payments(source.before(cutoff), warehouse, checkpoint),
            run_id,
        )
        txn.drop(PENDING_PAYMENT_TABLE)
        txn.append_split(
            new_rows,
            F.isnotnull("film_id"),
            into="fact_rental",
            otherwise=PENDING_PAYMENT_TABLE,
        )
        listing_path = f"_seen_files/{uuid4().hex}.json"
        txn.folder.publish(listing_path, json.dumps(sorted(files)).encode())
        txn.marks[FACT_WRITER_KEY] = {
            "files": listing_path,
            "cutoff": cutoff and cutoff.isoformat(),
        }


def _read_checkpoint(warehouse: Warehouse) -> _Checkpoint | None:
    metadata = warehouse.store.marks.get(FACT_WRITER_KEY)
    if not isinstance(metadata, dict):
        return None
    files = {
        FileVersion(*file)
        for file in json.loads(warehouse.store.folder.read_text(metadata["files"]))
    }
    return _Checkpoint(
        files, metadata["cutoff"] and datetime.fromisoformat(metadata["cutoff"])
    )


def _read_new_rows(source: Source, table: str, checkpoint: _Checkpoint) -> DataFrame:
    """Read rows from new files, plus rows in processed files that the previous cutoff excluded."""
    files = source.files(table)
    new_rows = source.in_files(table, files - checkpoint.files)
    if checkpoint.cutoff is None:
        return new_rows
    is_deferred = F.col(WRITE_TIME_COLUMNS[table]) >= timestamp_literal(
        checkpoint.cutoff
    )
    return new_rows.unionByName(
        source.in_files(table, files & checkpoint.files).filter(is_deferred)
    )


def _materialize_deferred_batch(batch: DataFrame, checkpoint: _Checkpoint) -> DataFrame:
    """Materialize a batch deferred by a cutoff to avoid repeated full table scans. New files alone need no copy."""
    return batch if checkpoint.cutoff is None else materialize(batch)


def _get_new_time_rows(
    source: Source, warehouse: Warehouse, checkpoint: _Checkpoint | None
) -> DataFrame:
    existing = warehouse.read("dim_time")
    if checkpoint:
        returned_rentals = (
            _read_new_rows(source, "rental", checkpoint)
            .filter("return_date IS NOT NULL")
            .select("rental_id", "return_date")
        )
        source = source.before(None).with_tables(
            rental=_materialize_deferred_batch(returned_rentals, checkpoint)
        )
        existing = existing.filter(
            build_range_filter(
                "time_id", compute_id_ranges(source["rental"], "rental_id")
            )
        )
    return warehouse.layout["dim_time"].new_rows(source, existing)


def _get_new_payments(
    source: Source, warehouse: Warehouse, checkpoint: _Checkpoint | None
) -> DataFrame:
    """Return payments missing from the fact table, in its schema. ``film_id`` is null for those not yet valid as sales."""
    payments = source["payment"]
    existing = warehouse.read("fact_rental")
    if checkpoint:
        pending = warehouse.store.read(PENDING_PAYMENT_TABLE)
        payments = _read_new_rows(source, "payment", checkpoint).unionByName(
            pending, allowMissingColumns=True
        )
    payments = payments.select("rental_id", "amount").dropna()
    if checkpoint:
        # The star load reuses its join shuffle to group by rental. Materializing the groups would add a second shuffle.
        payments = _materialize_deferred_batch(
            payments if warehouse.layout.skips_conflicts else count_copies(payments),
            checkpoint,
        )
        range_filter = build_range_filter(
            "rental_id", compute_id_ranges(payments, "rental_id")
        )
        source = source.with_tables(rental=source["rental"].filter(range_filter))
        existing = existing.filter(range_filter)
    if warehouse.layout.skips_conflicts:
        min_amounts = payments.groupBy("rental_id").agg(F.min("amount").alias("amount"))
        missing = insert_missing(existing, min_amounts, ["rental_id"])
    else:
        missing = payments if checkpoint else find_missing_copies(existing, payments)
    return join_rental_facts(source, missing, how="left")

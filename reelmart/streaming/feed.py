"""Write a stream to a table store with exactly-once semantics."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame

from reelmart.sources.scratch import short_lived_scratch
from reelmart.sources.table_store import TableStore, Transaction


def run_micro_batches(
    stream: DataFrame,
    store: TableStore,
    name: str,
    apply_batch: Callable[[DataFrame, Transaction], None],
    every: str | None = None,
) -> None:
    """Run ``apply_batch`` on each micro-batch until the input is drained or, with ``every``, the query is stopped.

    Spark replays the last batch after a failure. The batch id is committed atomically with the batch's
    changes, so a committed batch is skipped and an uncommitted one is safe to retry. Small appends are
    compacted and scratch files are deleted after each batch, so the stream can run indefinitely.
    """

    def apply_batch_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        progress = store.marks[name]
        if batch_id > progress["batch"]:
            with short_lived_scratch(store.spark), store.transaction() as txn:
                apply_batch(batch_df, txn)
                txn.merge_recent_appends()
                txn.marks[name] = {**progress, "batch": batch_id}

    # Store the checkpoint path with the tables, so that dropping them also resets the stream.
    with store.transaction() as txn:
        txn.marks.setdefault(
            name, {"checkpoint": f"_checkpoints/{name}-{uuid4().hex}", "batch": -1}
        )
    writer = stream.writeStream.foreachBatch(apply_batch_idempotently)
    writer = writer.option(
        "checkpointLocation", f"{store.location}/{store.marks[name]['checkpoint']}"
    )
    query = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()

import time
from collections import Counter
from pathlib import Path
from random import Random

import pytest

from reelmart import streaming, warehouse
from reelmart.desk.check_sql import CLOSINGS
from reelmart.session import run_concurrently
from reelmart.sources import table_store
from reelmart.sources.operational import Source
from reelmart.sources.scratch import get_app_scratch_dir
from reelmart.sources.table_store import TableStore
from reelmart.streaming import check_sql, standing
from reelmart.warehouse.check_sql import TIME_DIMENSION
from reelmart.warehouse.layouts import SNOWFLAKE
from reelmart.warehouse.tables import Warehouse
from tests.support.failures import stop_at_publication
from tests.support.small_shop import make_rows
from tests.support.tables import (
    add_file,
    assert_matches_sql,
    to_multiset,
    list_file_mtimes,
    make_df,
    run_sql,
    collect_tuples,
    write_tables,
)

# Maps each job to its streaming input tables and the reference SQL for its final result.
STREAMS = {
    streaming.stream_dim_time: (["rental"], TIME_DIMENSION),
    streaming.stream_snowflake_fact: (["payment"], check_sql.FACT_PER_PAYMENT),
    streaming.stream_sales_by_day: (["payment"], check_sql.DAILY_SALES),
    streaming.stream_returns: (["desk_request"], CLOSINGS),
    streaming.stream_request_counts: (["desk_request"], check_sql.HOURLY_REQUESTS),
    streaming.stream_unpaid_rentals: (["rental", "payment"], check_sql.UNPAID_RENTALS),
    streaming.stream_customer_visits: (["rental"], check_sql.CUSTOMER_VISITS),
}


class MicroBatchSource:
    """Test source that delivers each streamed table as four files, with rows in random order."""

    def __init__(self, source_dir, tables, streamed_tables):
        shuffled = {
            name: Random(7).sample(tables[name], len(tables[name]))
            for name in streamed_tables
        }
        self._parts = iter(
            [
                {name: rows[batch_index::4] for name, rows in shuffled.items()}
                for batch_index in range(4)
            ]
        )
        self.source = write_tables(source_dir, **{**tables, **next(self._parts)})

    def deliver(self):
        for name, rows in next(self._parts).items():
            add_file(self.source, name, rows)


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_results_are_independent_of_batching_arrival_order_and_restarts(
    spark, awkward_rows, tmp_path, target, job
):
    streamed_tables, reference_sql = STREAMS[job]
    batches = MicroBatchSource(tmp_path / "source", awkward_rows, streamed_tables)
    job(spark, batches.source, target)
    batches.deliver()
    with stop_at_publication(1):
        job(spark, batches.source, target)
    with stop_at_publication(1, just_after=True):
        job(spark, batches.source, target)
    batches.deliver()
    batches.deliver()
    assert_matches_sql(
        job(spark, batches.source, target, files_per_batch=1),
        batches.source,
        reference_sql,
    )


def test_star_fact_keeps_first_row_per_rental(spark, awkward_rows, tmp_path, target):
    batches = MicroBatchSource(tmp_path / "source", awkward_rows, ["payment"])
    initial_rows = to_multiset(
        streaming.stream_star_fact(spark, batches.source, target)
    )
    for _ in range(3):
        batches.deliver()
    with stop_at_publication(2):
        streaming.stream_star_fact(spark, batches.source, target, files_per_batch=1)
    final_rows = to_multiset(streaming.stream_star_fact(spark, batches.source, target))
    all_sales = to_multiset(run_sql(batches.source, check_sql.FACT_PER_PAYMENT))
    assert initial_rows < final_rows <= all_sales
    assert Counter(row[0] for row in final_rows.elements()) == Counter(
        {row[0] for row in all_sales}
    )


def test_late_rental_merges_visits_and_rewrites_only_affected_partitions(
    spark, tmp_path, target
):
    columns = "rental_id customer_id rental_date"
    initial_rows = make_rows(
        columns,
        (1, 1, "2023-01-10 12:00"),
        (2, 1, "2023-05-31 23:40"),
        (3, 1, "2023-06-01 00:40"),
    )
    source = write_tables(
        tmp_path / "source",
        rental=initial_rows + make_rows(columns, (9, 1, "2023-11-10 12:00")),
    )
    before_df = streaming.stream_customer_visits(spark, source, target)
    assert before_df.count() == 4
    add_file(source, "rental", make_rows(columns, (4, 1, "2023-06-01 00:10")))
    after_df = streaming.stream_customer_visits(spark, source, target)
    assert sorted(collect_tuples(after_df.select("rentals"))) == [(1,), (1,), (3,)]
    unchanged_files = set(before_df.inputFiles()) & set(after_df.inputFiles())
    assert sorted(Path(path).parent.name for path in unchanged_files) == [
        "period=202301",
        "period=202311",
    ]


def test_late_payment_clears_unpaid_rental_from_previous_month(spark, tmp_path, target):
    source = write_tables(
        tmp_path / "source",
        rental=make_rows("rental_id rental_date", (1, "2023-05-31 12:00")),
    )
    assert streaming.stream_unpaid_rentals(spark, source, target).count() == 1
    add_file(
        source,
        "payment",
        make_rows("rental_id amount payment_date", (1, "1.00", "2023-06-01 12:00")),
    )
    assert streaming.stream_unpaid_rentals(spark, source, target).count() == 0


@pytest.mark.parametrize(
    "load",
    [warehouse.refresh_snowflake, warehouse.load_snowflake],
    ids=lambda job: job.__name__,
)
def test_alternating_streaming_and_batch_loads_write_each_sale_exactly_once(
    spark, own_shop, target, load
):
    for job in (streaming.stream_snowflake_fact, load) * 2:
        add_file(
            own_shop, "payment", make_rows("rental_id amount", (1, "2.99"), (2, "5.00"))
        )
        job(spark, own_shop, target)
        fact_df = TableStore(spark, target).read("fact_rental").drop("load_run")
        assert_matches_sql(fact_df, own_shop, check_sql.FACT_PER_PAYMENT)


def test_stream_continues_from_batch_loaded_fact_and_reprocesses_after_drop(
    spark, shop, target
):
    warehouse.refresh_snowflake(spark, shop, target)
    for _ in range(2):
        assert streaming.stream_snowflake_fact(spark, shop, target).count() == 4
        Warehouse(TableStore(spark, target), SNOWFLAKE).drop()


def test_rental_lookup_prunes_partitions_despite_old_or_orphaned_ids(
    spark, awkward, target, monkeypatch
):
    monkeypatch.setattr(standing, "RENTALS_PER_RANGE", 50)
    source = Source(spark, awkward)
    store = TableStore(spark, target)
    for _ in range(2):
        lookup = standing.RentalLookup(
            source, store, "lookup", source["rental"], ["rental"]
        )
    assert (store.version, len(store.partitions("lookup"))) == (1, 11)
    pruned_df = lookup.near(
        make_df(spark, "rental_id bigint", [(490,), (491,), (3,), (2**50,), (None,)])
    )
    assert len(pruned_df.inputFiles()) == 2
    assert {(490,), (491,), (3,)} <= set(collect_tuples(pruned_df.select("rental_id")))


def test_stream_compacts_appends_and_cleans_up_scratch_files(
    spark, own_shop, target, monkeypatch
):
    monkeypatch.setattr(table_store, "APPENDS_PER_MERGE", 2)
    for request_id in range(7):
        add_file(
            own_shop,
            "desk_request",
            make_rows("request_id", (request_id,), (request_id + 1,)),
        )
    scratch_dir = get_app_scratch_dir(spark).removeprefix("file:")
    mtimes_before = list_file_mtimes(scratch_dir)
    counts_df = streaming.stream_request_counts(
        spark, own_shop, target, files_per_batch=1
    )
    assert collect_tuples(counts_df.select("requests")) == [(8,)]
    assert (
        len(
            {
                Path(path).parent
                for path in TableStore(spark, target).read("seen_request").inputFiles()
            }
        )
        == 1
    )
    assert list_file_mtimes(scratch_dir) == mtimes_before


def test_long_running_stream_ingests_files_until_stopped(spark, tmp_path, target):
    source = write_tables(
        tmp_path / "source",
        rental=make_rows("rental_id return_date", (1, "2023-05-01")),
    )

    def wait_for_rows(expected_count):
        deadline = time.monotonic() + 120
        while not (
            (store := TableStore(spark, target)).exists("dim_time")
            and store.count("dim_time") == expected_count
        ):
            assert time.monotonic() < deadline
            time.sleep(0.2)

    def add_file_and_stop_streams():
        try:
            wait_for_rows(1)
            add_file(
                source,
                "rental",
                make_rows(
                    "rental_id return_date", (1, "2023-05-01"), (2, "2023-05-02")
                ),
            )
            wait_for_rows(2)
        finally:
            for query in spark.streams.active:
                query.stop()

    dim_time_df, _ = run_concurrently(
        spark,
        lambda: streaming.stream_dim_time(spark, source, target, every="1 second"),
        add_file_and_stop_streams,
    )
    assert sorted(collect_tuples(dim_time_df.select("time_id"))) == [(1,), (2,)]

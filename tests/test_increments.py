"""Tests that incremental refreshes read only new data and produce the same result as a full load."""

from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reelmart import first_export, warehouse
from reelmart.operators import ranges
from reelmart.operators.ranges import (
    compute_id_ranges,
    compute_range_bounds,
    range_index,
    build_range_filter,
)
from reelmart.sources.table_store import TableStore
from reelmart.streaming.check_sql import FACT_PER_PAYMENT
from reelmart.warehouse.check_sql import REFRESHED_SNOWFLAKE_FACT, TIME_DIMENSION
from tests.support.failures import stop_at_publication
from tests.support.plans import plans_of_actions, plans_of_writes, count_scans
from tests.support.small_shop import make_rows, small_shop_tables
from tests.support.tables import (
    add_file,
    assert_matches_sql,
    to_multiset,
    make_df,
    collect_tuples,
    write_tables,
)


@pytest.mark.parametrize(
    "job",
    [first_export.refresh_snowflake, first_export.refresh_star],
    ids=["snowflake", "star"],
)
def test_rerun_without_new_files_is_no_op(spark, shop, target, job):
    initial_rows = to_multiset(job(spark, shop, target))
    with plans_of_writes() as plans:
        assert to_multiset(job(spark, shop, target)) == initial_rows
    assert plans == []


def test_backfill_resumes_from_incomplete_cutoff(spark, awkward, target):
    with stop_at_publication(4):
        first_export.refresh_snowflake(spark, awkward, target)
    assert_matches_sql(
        first_export.refresh_snowflake(spark, awkward, target),
        awkward,
        REFRESHED_SNOWFLAKE_FACT,
    )


def test_refresh_handles_out_of_order_rows_across_tables(
    spark, awkward_rows, tmp_path, target
):
    incremental_tables = ("payment", "rental", "inventory", "film", "staff")
    shuffled_tables = {
        name: Random(3).sample(awkward_rows[name], len(awkward_rows[name]))
        for name in incremental_tables
    }
    source = write_tables(tmp_path / "a source", store=awkward_rows["store"])
    for batch_index in range(3):
        for name, table in shuffled_tables.items():
            add_file(source, name, table[batch_index::3])
        if batch_index == 1:
            with stop_at_publication(2):
                warehouse.refresh_snowflake(spark, source, target)
        fact_df = warehouse.refresh_snowflake(spark, source, target)
    assert_matches_sql(fact_df.drop("load_run"), source, FACT_PER_PAYMENT)
    assert_matches_sql(
        TableStore(spark, target).read("dim_time").drop("load_run"),
        source,
        TIME_DIMENSION,
    )


def test_processed_payment_files_are_reread_only_after_modification(
    spark, own_shop, target, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    (old_file,) = Path(own_shop, "payment.parquet").iterdir()
    warehouse.refresh_snowflake(spark, own_shop, target)
    add_file(own_shop, "payment", make_rows("rental_id amount", (1, "2.99")))
    with plans_of_writes() as plans:
        assert warehouse.refresh_snowflake(spark, own_shop, target).count() == 4 + 1
    assert not any(
        old_file.name in plan or "payment.parquet]" in plan or "/fact_rental" in plan
        for plan in plans
    )
    pq.write_table(pa.concat_tables([pq.read_table(old_file)] * 2), old_file)
    assert warehouse.refresh_snowflake(spark, own_shop, target).count() == 2 * 4 + 1


@pytest.mark.parametrize(
    ("job", "sales"),
    [
        (
            first_export.refresh_snowflake,
            {(1, 2, 1): 2, (1, 1, 2): 2, (2, 3, 2): 2, (2, 4, 3): 4},
        ),
        (first_export.refresh_star, {(1, 2, 1): 1, (2, 3, 2): 2}),
    ],
    ids=["snowflake", "star"],
)
def test_backfill_stages_handle_edge_case_rows_without_extra_scans(
    spark, tmp_path, target, configure, job, sales
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    # Synthetic data with null and duplicate IDs, duplicate payments, and payments that produce no fact rows.
    first_date = "2022-05-01"
    second_date = "2023-01-01"
    third_date = "2023-07-01"
    rentals = make_rows(
        "rental_id inventory_id staff_id return_date last_update",
        (1, 1, 1, first_date, first_date),
        (1, 1, 1, second_date, second_date),
        *[(2, 2, 1, second_date, second_date)] * 2,
        (3, 2, 1, None, third_date),
        (None, 2, 1, third_date, third_date),
    )
    payments = make_rows(
        "rental_id amount payment_date",
        *[(1, "2.00", first_date), (2, "4.00", third_date)] * 2,
        (1, "1.00", second_date),
        (2, "3.00", first_date),
        (2, None, second_date),
        (3, "5.00", second_date),
        (None, "6.00", third_date),
    )
    source = write_tables(
        tmp_path / "source",
        **{**small_shop_tables(), "rental": rentals, "payment": payments},
    )
    with plans_of_actions() as plans:
        fact_df = job(spark, source, target)
    assert to_multiset(fact_df.select("rental_id", "amount", "load_run")) == sales
    store = TableStore(spark, target)
    assert set(
        collect_tuples(store.read("dim_time").select("time_id", "load_run"))
    ) == {(1, 1), (2, 2), (None, 3)}
    assert collect_tuples(
        store.read("waiting_payment").select("rental_id", "amount")
    ) == [(3, 5)]
    # Skip the first stage's two writes. Each later stage reads rentals for both the time dimension and the fact table.
    assert count_scans(plans[2:], "/payment.parquet") == 2
    assert sum("/rental.parquet" in plan for plan in plans[2:]) == 2 * 2


def test_outlier_ids_get_separate_ranges(spark, monkeypatch):
    ids_df = make_df(
        spark,
        "id bigint",
        [
            (value,)
            for value in (None, -(2**63), 17, *range(90_000, 93_000, 7), 2**63 - 1)
        ],
    )
    assert compute_id_ranges(ids_df, "id") == [
        (-(2**63), -(2**63)),
        (17, 17),
        (90_000, 92_996),
        (2**63 - 1, 2**63 - 1),
    ]
    monkeypatch.setattr(ranges, "MAX_RANGES", 3)
    assert compute_id_ranges(ids_df, "id")[1] == (17, 92_996)
    assert (
        ids_df.filter(build_range_filter("id", compute_id_ranges(ids_df, "id"))).count()
        == ids_df.count() - 1
    )
    assert ids_df.filter(
        build_range_filter("id", compute_id_ranges(ids_df.limit(0), "id"))
    ).isEmpty()


@pytest.mark.parametrize(
    ("step", "count"), [(2**8, 2048), (2**8, 2049), (2**8, 20_000), (2**40, 3000)]
)
def test_id_ranges_are_computed_in_one_pass_for_any_bucket_width(spark, step, count):
    ids_df = spark.range(0, step * count, step).union(
        make_df(spark, "id bigint", [(None,), (0,), (-(2**62),)])
    )
    with plans_of_actions() as plans:
        id_ranges = compute_id_ranges(ids_df, "id")
    assert (id_ranges[0], id_ranges[1][0], id_ranges[-1][1]) == (
        (-(2**62), -(2**62)),
        0,
        step * (count - 1),
    )
    assert ids_df.filter(build_range_filter("id", id_ranges)).count() == count + 2
    assert len(plans) == 1


def test_sparse_ids_are_fully_covered_and_evenly_partitioned(spark):
    ids_df = spark.range(5000).selectExpr("xxhash64(id) AS id")
    assert (
        ids_df.filter(build_range_filter("id", compute_id_ranges(ids_df, "id"))).count()
        == 5000
    )
    range_sizes = collect_tuples(
        ids_df.groupBy(range_index("id", compute_range_bounds(ids_df, "id", 5))).count()
    )
    assert sorted(range_sizes) == [
        (index, pytest.approx(1000, rel=0.25)) for index in range(5)
    ]

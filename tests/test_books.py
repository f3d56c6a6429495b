"""Tests for desk jobs with out-of-order requests, and for using one job's output as the next job's source."""

import re
from datetime import date
from decimal import Decimal
from functools import partial
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from reelmart import desk, first_export, reports, streaming, warehouse
from reelmart.errors import LocationError
from reelmart.sources.operational import Source
from reelmart.sources.schemas import RENT, RETURN, SIGN_UP
from reelmart.sources.table_store import TableStore
from tests.support.failures import stop_at_publication
from tests.support.plans import plans_of_actions, count_scans
from tests.support.small_shop import make_return_requests, make_rows, small_shop_tables
from tests.support.tables import (
    add_file,
    to_multiset,
    collect_records,
    collect_tuples,
    write_tables,
)

JOBS = {
    "onboard_customers": first_export.onboard_customers,
    "get_or_create_places": desk.get_or_create_places,
    "record_rentals": desk.record_rentals,
    "process_returns": desk.process_returns,
    "late_fee_payments": desk.late_fee_payments,
    "returns_to_sales": desk.returns_to_sales,
    "merge_rental_changes": desk.merge_rental_changes,
    "apply_authorized_requests": partial(
        desk.apply_authorized_requests, as_of="2024-02-01"
    ),
}

# A new customer rents inventory item 2, at 2.99 a day, and returns it two days late.
NEW_CUSTOMER_REQUESTS = [
    {
        "request_id": 1,
        "request_type": SIGN_UP,
        "first_name": "Ben",
        "city_name": "Lisk",
        "country_name": "Osk",
    },
    {
        "request_id": 3,
        "request_type": RENT,
        "rental_date": "2024-01-02",
        "inventory_id": 2,
        "customer_id": 2,
    },
    {
        "request_id": 5,
        "request_type": RETURN,
        "rental_id": 7,
        "called_at": "2024-01-07 09:00",
    },
]
CLERK_GRANTS = make_rows(
    "entry_type principal privilege object_kind object_name",
    ("grant", "clerk", "EXECUTE", "function", None),
    *(
        ("object", None, None, "function", routine)
        for routine in (SIGN_UP, RENT, RETURN)
    ),
)


def with_clerk_caller(requests):
    return [{"caller": "clerk", "staff_id": 1, **request} for request in requests]


def snapshot_tables(spark, target):
    stores = TableStore(spark, target), TableStore(spark, target / "warehouse")
    tables = {
        name: store.read(name).drop("load_run")
        for store in stores
        for name in store.table_names
    }
    return {
        name: sorted(map(str, collect_records(table))) for name, table in tables.items()
    }


@pytest.mark.parametrize("name", JOBS)
def test_out_of_order_incremental_runs_with_failure_match_full_run(
    spark, awkward_rows, tmp_path, name
):
    job = JOBS[name]
    requests = Random(5).sample(
        awkward_rows["desk_request"], len(awkward_rows["desk_request"])
    )
    source = write_tables(
        tmp_path / "source", **{**awkward_rows, "desk_request": requests[0::3]}
    )
    job(spark, source, tmp_path / "stepwise")
    add_file(source, "desk_request", requests[1::3])
    with stop_at_publication(2):
        job(spark, source, tmp_path / "stepwise")
    add_file(source, "desk_request", requests[2::3])
    incremental, full = (
        sorted(map(str, collect_records(job(spark, source, tmp_path / mode))))
        for mode in ("stepwise", "fresh")
    )
    assert incremental == full
    assert snapshot_tables(spark, tmp_path / "stepwise") == snapshot_tables(
        spark, tmp_path / "fresh"
    )


def test_only_out_of_order_requests_trigger_replay(spark, own_shop, target):
    def ingest_requests(*request_ids):
        add_file(
            own_shop,
            "desk_request",
            [
                {"request_id": request_id, "request_type": RENT}
                for request_id in request_ids
            ],
        )
        responses = desk.record_rentals(spark, own_shop, target).select(
            "request_id", "rental_id"
        )
        return sorted(collect_tuples(responses)), TableStore(spark, target).marks.get(
            "replays", 0
        )

    assert ingest_requests(10) == ([(10, 7)], 0)
    assert ingest_requests(10, 30) == ([(10, 7), (30, 8)], 0)
    assert ingest_requests(20) == ([(10, 7), (20, 8), (30, 9)], 1)
    version = TableStore(spark, target).version
    ingest_requests(20)
    assert TableStore(spark, target).version == version


def test_chained_jobs_propagate_late_fee_to_daily_report(spark, own_shop, tmp_path):
    add_file(own_shop, "desk_request", with_clerk_caller(NEW_CUSTOMER_REQUESTS))
    customers_dir, rentals_dir, returns_dir, warehouse_dir = (
        tmp_path / name for name in ("signed_up", "lent", "returned", "loaded")
    )
    desk.onboard_customers(spark, own_shop, customers_dir)
    desk.record_rentals(spark, customers_dir, rentals_dir)
    desk.returns_to_sales(spark, rentals_dir, returns_dir)
    warehouse.load_snowflake(spark, returns_dir, warehouse_dir)
    expected_row = (Decimal("5.98"), 1, date(2024, 1, 7))
    assert (
        collect_tuples(TableStore(spark, warehouse_dir).read("report_sales_by_day"))[0]
        == expected_row
    )
    assert collect_tuples(reports.sales_by_day(spark, returns_dir))[0] == expected_row
    assert collect_tuples(
        desk.find_customers_by_name(spark, returns_dir, "Ben").select("customer_id")
    ) == [(2,)]
    assert Source(spark, returns_dir)["desk_request"].isEmpty()
    with pytest.raises(LocationError, match="cannot be streamed"):
        streaming.stream_dim_time(spark, returns_dir)


def test_downstream_job_picks_up_upstream_changes(spark, own_shop, tmp_path):
    def run_and_get_statuses():
        desk.record_rentals(spark, own_shop, tmp_path / "lent")
        return collect_tuples(
            desk.process_returns(
                spark, tmp_path / "lent", tmp_path / "returned"
            ).select("status")
        )

    add_file(own_shop, "desk_request", NEW_CUSTOMER_REQUESTS[2:])
    assert run_and_get_statuses() == [("unknown_rental",)]
    add_file(own_shop, "desk_request", NEW_CUSTOMER_REQUESTS[:2])
    assert run_and_get_statuses() == [("ok",)]


def test_desk_to_sales_restates_revenue_for_late_request_and_is_idempotent(
    spark, own_shop, target
):
    def run_and_get_recent_sales():
        daily_sales = (
            desk.desk_to_sales(spark, own_shop, target)
            .filter("year(return_day) > 2020")
            .drop("month")
        )
        return sorted(tuple(map(str, row)) for row in collect_tuples(daily_sales))

    add_file(own_shop, "access_rule", CLERK_GRANTS)
    add_file(
        own_shop,
        "desk_request",
        with_clerk_caller(
            NEW_CUSTOMER_REQUESTS + make_return_requests((6, 5, "2023-05-02 20:00"))
        ),
    )
    add_file(own_shop, "desk_request", make_return_requests((7, 6, "2023-05-09")))
    existing_rental_row = ("2023-05-02", "2", "5.98", "2.99", "0.00")
    assert run_and_get_recent_sales() == [
        existing_rental_row,
        ("2024-01-07", "1", "5.98", "5.98", "5.98"),
    ]
    add_file(
        own_shop,
        "desk_request",
        with_clerk_caller(make_return_requests((4, 7, "2024-01-06 09:00"))),
    )
    for _ in range(2):
        assert run_and_get_recent_sales() == [
            existing_rental_row,
            ("2024-01-06", "1", "2.99", "2.99", "2.99"),
        ]


@pytest.fixture(scope="module")
def odd_day(spark, tmp_path_factory):
    """Fail a job after its journal commit, rerun it, and return its table store and the recovery run's plans."""
    # Synthetic edge cases: a null rental ID, an ID that is both open and returned, and duplicate requests.
    tables = small_shop_tables()
    tables["rental"] += make_rows(
        "rental_id return_date", (None, None), (5, "2023-01-01"), (20, "2023-01-01")
    )
    requests = with_clerk_caller(
        [
            *make_return_requests((2, 5, "2023-05-02 20:00"), (None, 1, "2024-01-01")),
            *NEW_CUSTOMER_REQUESTS[:2],
        ]
    )
    base_dir = tmp_path_factory.mktemp("odd_day")
    source = write_tables(
        base_dir / "source",
        **tables,
        access_rule=CLERK_GRANTS,
        desk_request=requests * 2,
    )
    with stop_at_publication(1, just_after=True):
        desk.desk_to_sales(spark, source, base_dir / "books")
    add_file(
        source,
        "desk_request",
        with_clerk_caller(
            make_return_requests((4, 21, "2024-01-07 09:00"), (6, None, "2024-01-08"))
        ),
    )
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        with plans_of_actions() as plans:
            desk.desk_to_sales(spark, source, base_dir / "books")
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    return TableStore(spark, base_dir / "books"), plans


def test_only_requests_with_null_id_are_deduplicated_again(odd_day):
    store, plans = odd_day
    assert to_multiset(store.read("permitted_request").select("request_id")) == {
        (request_id,): 1 for request_id in (None, 1, 2, 3, 4, 6)
    }
    (lines,) = (plan.splitlines() for plan in plans if "not_applied" in plan)
    shuffle_index = next(
        i for i, line in enumerate(lines) if "Exchange" in line and "request_id" in line
    )
    assert "IsNull(request_id)" in next(
        line for line in lines[shuffle_index:] if "FileScan" in line
    )


def test_permitted_requests_are_sorted_by_type_within_files(odd_day):
    store, plans = odd_day
    files = Path(store.home("permitted_request").removeprefix("file:")).rglob(
        "*.parquet"
    )
    types_per_file = [pq.read_table(file)["request_type"].to_pylist() for file in files]
    assert types_per_file and all(
        request_types == sorted(request_types) for request_types in types_per_file
    )
    assert any(
        re.search(r"Sort \[table#\d+ ASC NULLS FIRST, request_type#", plan)
        for plan in plans
    )


def test_open_rentals_and_max_id_share_one_scan(odd_day):
    store, plans = odd_day
    assert collect_tuples(
        store.read("answer").filter("request_id = 3").select("rental_id")
    ) == [(21,)]
    assert sorted(
        collect_tuples(store.read("closing").select("rental_id", "request_id"))
    ) == [(5, 2), (21, 4)]
    return_dates = (
        store.read("rental")
        .filter("rental_id IS NULL OR rental_id = 5")
        .selectExpr("date(return_date)")
    )
    assert to_multiset(return_dates) == {(None,): 1, (date(2023, 5, 2),): 2}
    assert count_scans(plans, "/rental.parquet") == 3

from datetime import date
from decimal import Decimal
from urllib.parse import urlparse

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelmart import reports, warehouse
from reelmart.errors import LocationError
from reelmart.plans.sales import sales
from reelmart.sources.table_store import TableStore
from reelmart.warehouse import check_sql
from reelmart.warehouse.layouts import SNOWFLAKE, STAR
from reelmart.warehouse.tables import Warehouse, open_warehouse
from tests.support.failures import stop_at_publication
from tests.support.small_shop import DRAMA, HEIST, make_rows, small_shop_tables
from tests.support.tables import (
    add_file,
    assert_matches_sql,
    to_multiset,
    list_file_mtimes,
    collect_records,
    collect_tuples,
    write_tables,
)

DAILY_SALES = [
    (Decimal("4.99"), 2, date(2006, 2, 2)),
    (Decimal("3.99"), 5, date(2005, 5, 26)),
    (Decimal("0.99"), 5, date(2005, 5, 27)),
]


def snapshot_tables(stored: Warehouse) -> list:
    names = [table.name for table in stored.layout.tables]
    return [
        (
            to_multiset(stored.read(name, with_run=True)),
            stored.quarantined(name).count(),
        )
        for name in names
    ]


def test_daily_sales_come_sorted_by_month_so_that_years_interleave(spark, shop):
    assert collect_tuples(reports.sales_by_day(spark, shop)) == DAILY_SALES


def test_parents_load_before_their_children():
    def names(stages):
        return [[table.name for table in stage] for stage in stages]

    assert names(SNOWFLAKE.load_stages()) == [
        ["dim_category", "dim_store", "dim_time"],
        ["dim_film"],
        ["bridge_actor", "fact_rental"],
    ]
    assert names(SNOWFLAKE.load_stages("bridge_actor")) == [
        ["dim_category"],
        ["dim_film"],
        ["bridge_actor"],
    ]
    assert names(STAR.load_stages("bridge_actor")) == [["bridge_actor"]]


@pytest.mark.parametrize("layout", [SNOWFLAKE, STAR], ids=lambda layout: layout.name)
def test_a_second_load_changes_nothing(spark, awkward, target, layout):
    source, stored = open_warehouse(spark, awkward, target, layout)
    stored.load(source)
    first = snapshot_tables(stored)
    stored.load(source)
    assert snapshot_tables(stored) == first


def test_refused_rows_are_quarantined_until_the_source_is_put_right(
    spark, shop, tmp_path, target
):
    tables = small_shop_tables()
    tables["film"][0]["categories"] = [HEIST, DRAMA]
    tables["actor"][0]["last_name"] = "x" * 46
    tables["payment"].append({"rental_id": 2, "amount": None})
    warehouse.load_snowflake(spark, write_tables(tmp_path / "faulty", **tables), target)

    def reasons():
        stored = Warehouse(TableStore(spark, target), SNOWFLAKE)
        refused = (
            stored.quarantined(table.name).select("table_name", "reason")
            for table in SNOWFLAKE.tables
        )
        return {
            reason: count
            for table in refused
            for reason, count in to_multiset(table).items()
        }

    assert reasons() == {
        ("dim_film", "film_id is repeated"): 2,
        ("bridge_actor", "film_id is not in dim_film"): 1,
        ("bridge_actor", "last_name is longer than 45"): 1,
        ("bridge_actor", "last_name is longer than 45; film_id is not in dim_film"): 1,
        ("fact_rental", "film_id is not in dim_film"): 3,
        ("fact_rental", "amount is null"): 1,
    }
    assert_matches_sql(
        warehouse.load_snowflake(spark, shop, target), shop, check_sql.SNOWFLAKE_SUMMARY
    )
    assert reasons() == {}
    assert (
        collect_tuples(TableStore(spark, target).read("report_sales_by_day"))
        == DAILY_SALES
    )


def test_an_audit_finds_what_an_unchecked_refresh_let_in(spark, own_shop, target):
    warehouse.load_star(spark, own_shop, target)
    assert warehouse.audit_warehouse(spark, target, "star").isEmpty()
    add_file(own_shop, "inventory", make_rows("inventory_id film_id", (60, 4)))
    add_file(
        own_shop,
        "rental",
        make_rows(
            "rental_id inventory_id staff_id return_date", (7, 60, 1, "2023-05-01")
        ),
    )
    add_file(own_shop, "payment", make_rows("rental_id amount", (7, "0.99")))
    warehouse.refresh_star(spark, own_shop, target)
    found = warehouse.audit_warehouse(spark, target, "star")
    assert collect_tuples(found) == [
        ("fact_rental", "film_id is not in dim_film", 1, Decimal("0.99"))
    ]


def test_a_strict_load_writes_clean_tables_and_leaves_a_refused_one_empty(
    spark, own_shop, target
):
    assert_matches_sql(
        warehouse.strict_star_load(spark, own_shop),
        own_shop,
        check_sql.STRICT_STAR_OUTCOMES,
    )
    add_file(own_shop, "payment", make_rows("rental_id amount", (1, None)))
    outcomes = collect_tuples(warehouse.strict_star_load(spark, own_shop, target))
    assert outcomes == [
        ("dim_store", 2, 0, 2),
        ("dim_time", 4, 0, 4),
        ("dim_film", 3, 0, 3),
        ("fact_rental", 3, 1, 0),
        ("bridge_actor", 3, 0, 3),
    ]
    store = TableStore(spark, target)
    assert [store.count(name) for name, *_ in outcomes] == [
        written for *_, written in outcomes
    ]


def test_late_payments_join_the_snowflake_and_leave_the_star_as_it_was(
    spark, own_shop, tmp_path
):
    def first_rental(refresh):
        fact = refresh(spark, own_shop, tmp_path / refresh.__name__)
        return sorted(
            (str(row["amount"]), row["load_run"])
            for row in collect_records(fact.filter("rental_id = 1"))
        )

    assert first_rental(warehouse.refresh_snowflake) == [("1.00", 1), ("2.99", 1)]
    assert first_rental(warehouse.refresh_star) == [("1.00", 1)]
    add_file(
        own_shop, "payment", make_rows("rental_id amount", (1, "2.99"), (1, "-1.00"))
    )
    assert first_rental(warehouse.refresh_snowflake) == [
        ("-1.00", 2),
        ("1.00", 1),
        ("2.99", 1),
        ("2.99", 2),
    ]
    assert first_rental(warehouse.refresh_star) == [("1.00", 1)]


@pytest.mark.parametrize(
    "job",
    [warehouse.snowflake_fact, warehouse.export_sales_extract],
    ids=["fact", "extract"],
)
def test_a_mass_of_equal_payments_is_kept_whole_and_written_by_several_tasks(
    spark, own_shop, many_partitions, job
):
    add_file(own_shop, "payment", make_rows("rental_id amount", (3, "4.99")) * 200_000)
    stored = job(spark, own_shop).filter("rental_id = 3")
    rows_per_file = to_multiset(stored.select(F.input_file_name()))
    assert rows_per_file.total() == 200_001
    assert len(rows_per_file) >= min(2, spark.sparkContext.defaultParallelism)


def test_new_credits_continue_the_stored_numbers(spark, own_shop, target):
    warehouse.extend_actor_bridge(spark, own_shop, target)
    add_file(own_shop, "film_actor", make_rows("actor_id film_id", (2, 4), (2, 2)))
    bridge = warehouse.extend_actor_bridge(spark, own_shop, target)
    assert sorted(collect_tuples(bridge)) == [
        (1, 1, 1, 1),
        (2, 2, 1, 1),
        (3, 1, 2, 1),
        (4, 2, 2, 2),
        (5, 2, 4, 2),
    ]


@pytest.mark.parametrize(
    "publication", [1, 2, 3], ids=["creating", "dim_time", "fact_rental"]
)
def test_a_stopped_load_resumes_to_the_same_warehouse(
    spark, awkward, target, publication
):
    with stop_at_publication(publication):
        warehouse.refresh_snowflake(spark, awkward, target)
    assert_matches_sql(
        warehouse.resume_load(spark, awkward, target),
        awkward,
        check_sql.MONTHLY_CONTROL_TOTALS,
    )


def test_the_layouts_cannot_share_a_place_until_one_is_dropped(spark, shop, target):
    source, snowflake = open_warehouse(spark, shop, target, SNOWFLAKE)
    snowflake.refresh(source, "dim_time")
    with pytest.raises(LocationError):
        open_warehouse(spark, shop, target, STAR)
    snowflake.drop()
    snowflake.drop()
    _, star = open_warehouse(spark, shop, target, STAR)
    assert star.read("dim_time").isEmpty()
    assert star.read("dim_film").dtypes == list(STAR["dim_film"].columns.items())


def test_a_repair_removes_doubled_facts_and_keeps_equal_payments(
    spark, own_shop, target, tmp_path
):
    warehouse.load_snowflake(spark, own_shop, target)
    add_file(own_shop, "payment", make_rows("rental_id amount", (1, "2.99")))
    source, damaged = open_warehouse(spark, own_shop, target, SNOWFLAKE)
    damaged.refresh(source, "dim_time", "fact_rental")
    sound = to_multiset(damaged.read("fact_rental", with_run=True))
    with damaged.store.transaction() as change:
        damaged.append(change, "fact_rental", sales(source).filter("amount > 2"), run=2)
    removed = warehouse.repair_facts(spark, own_shop, target, tmp_path / "repaired")
    assert sorted(collect_tuples(removed)) == [
        (1, Decimal("2.99"), 4, 2, Decimal("5.98")),
        (3, Decimal("4.99"), 2, 1, Decimal("4.99")),
    ]
    repaired = TableStore(spark, tmp_path / "repaired")
    assert (to_multiset(repaired.read("fact_rental")), repaired.count("dim_time")) == (
        sound,
        4,
    )
    assert repaired.table_names == damaged.store.table_names
    with pytest.raises(LocationError):
        warehouse.repair_facts(spark, own_shop, target, target)


def test_extract_files_lie_in_monthly_folders_and_are_sorted(spark, awkward):
    for uri in warehouse.export_sales_extract(spark, awkward).inputFiles():
        stored = pq.ParquetFile(urlparse(uri).path).read().to_pylist()
        order = [
            (
                row["return_day"],
                row["category_name"] is None,
                row["category_name"] or "",
            )
            for row in stored
        ]
        assert order == sorted(order)
        assert all(f"/year={day.year}/month={day.month}/" in uri for day, *_ in order)


def test_exporting_a_month_again_replaces_only_that_month(spark, own_shop, target):
    before = set(warehouse.export_sales_extract(spark, own_shop, target).inputFiles())
    add_file(
        own_shop, "payment", make_rows("rental_id amount", (2, "7.00"), (3, "8.00"))
    )
    extract = warehouse.export_sales_extract(
        spark, own_shop, target, months=["2005-05"]
    )
    assert sorted(str(row["amount"]) for row in collect_records(extract)) == [
        "0.99",
        "1.00",
        "2.99",
        "4.99",
        "7.00",
    ]
    assert before & set(extract.inputFiles()) == {
        path for path in before if "/month=2/" in path
    }
    per_month = f"SELECT year, month, count(*) FROM '{target}/sales_extract/**/*.parquet' GROUP BY ALL ORDER BY ALL"
    assert duckdb.sql(per_month).fetchall() == [(2005, 5, 4), (2006, 2, 1)]
    assert duckdb.sql(
        f"SELECT count(*) FROM '{target}/superseded/**/*.parquet'"
    ).fetchall() == [(3,)]


def test_an_export_leaves_a_folder_of_someone_else_alone(spark, shop, tmp_path):
    (tmp_path / "sales_extract").mkdir()
    with pytest.raises(LocationError, match="not written by this job"):
        warehouse.export_sales_extract(spark, shop, tmp_path)


def test_a_rebuild_that_stops_before_every_publication_still_ends(spark, shop, target):
    with stop_at_publication(1):
        warehouse.rebuild_warehouse(spark, shop, target)
    for number in (2, 2, 2, 3, 4, 2, 2, 2, 2, 3):
        with stop_at_publication(number):
            warehouse.rebuild_warehouse(spark, shop, target)
    for _ in range(2):
        assert_matches_sql(
            warehouse.rebuild_warehouse(spark, shop, target),
            shop,
            check_sql.REBUILD_STAGES,
        )
    assert (
        spark.read.parquet(TableStore(spark, target).home("fact_rental")).count() == 3
    )


def test_a_strict_snowflake_load_passes_a_refusal_on_to_the_tables_below(
    spark, own_shop
):
    def outcomes():
        return [
            counts
            for _, *counts in collect_tuples(
                warehouse.strict_snowflake_load(spark, own_shop)
            )
        ]

    assert outcomes() == [
        [2, 0, 2],
        [2, 0, 2],
        [4, 0, 4],
        [3, 0, 3],
        [3, 0, 3],
        [4, 0, 4],
    ]
    add_file(
        own_shop,
        "film",
        make_rows("film_id title categories", (5, "Both", [HEIST, DRAMA])),
    )
    assert outcomes() == [
        [2, 0, 2],
        [2, 0, 2],
        [4, 0, 4],
        [5, 2, 0],
        [3, 3, 0],
        [4, 4, 0],
    ]


def test_a_loaded_star_is_reported_without_its_source_and_stays_as_it_is(
    spark, shop, target
):
    lowest_amounts = [
        DAILY_SALES[0],
        (Decimal("1.00"), 5, date(2005, 5, 26)),
        DAILY_SALES[2],
    ]
    assert (
        collect_tuples(warehouse.star_sales_by_day(spark, shop, target))
        == lowest_amounts
    )
    source, stored = open_warehouse(spark, shop, target, STAR)
    with stop_at_publication(1), stored.store.transaction() as change:
        stored.append(change, "fact_rental", sales(source), run=2)
    files = list_file_mtimes(target)
    report = warehouse.warehouse_sales_report(spark, target)
    assert sorted(collect_tuples(report.filter("grain = 'month'"))) == [
        ("star", "month", 2005, 5, None, 2, Decimal("1.99")),
        ("star", "month", 2006, 2, None, 1, Decimal("4.99")),
    ]
    assert_matches_sql(report, shop, check_sql.STAR_SALES_REPORT)
    assert list_file_mtimes(target) == files and all(
        target in path for path in report.inputFiles()
    )


def test_the_quarantine_report_names_the_revenue_held_back(spark, own_shop):
    add_file(own_shop, "inventory", make_rows("inventory_id film_id", (60, 4)))
    add_file(
        own_shop,
        "rental",
        make_rows(
            "rental_id inventory_id staff_id return_date", (7, 60, 1, "2023-05-01")
        ),
    )
    add_file(
        own_shop,
        "payment",
        make_rows("rental_id amount", (7, "0.99"), (7, "0.99"), (1, None)),
    )
    assert sorted(collect_tuples(warehouse.quarantine_report(spark, own_shop))) == [
        ("fact_rental", "amount is null", 1, Decimal("0.00")),
        ("fact_rental", "film_id is not in dim_film", 2, Decimal("1.98")),
    ]


def test_legacy_loads_double_rows_and_when_strict_lose_whole_tables(spark, own_shop):
    def counts(job, **options):
        return [
            row["row_count"] for row in collect_records(job(spark, own_shop, **options))
        ]

    assert counts(warehouse.load_snowflake_as_written) == [2, 2, 4, 3, 2 * 3, 2 * 4]
    add_file(
        own_shop, "film", make_rows("film_id title categories", (5, "t" * 151, [HEIST]))
    )
    assert counts(warehouse.load_star_as_written) == [2, 4, 3, 3, 2 * 3]
    assert counts(warehouse.load_star_as_written, strict=True) == [2, 4, 0, 0, 2 * 3]

from datetime import datetime
from decimal import Decimal

import pytest

from reelmart import desk, warehouse
from reelmart.desk import check_sql
from reelmart.desk.sql_functions import register_sql_functions
from reelmart.errors import LocationError, RowsRejectedError
from reelmart.plans.pricing import with_rental_rate
from reelmart.sources.operational import Source
from reelmart.sources.schemas import SIGN_UP
from reelmart.sources.table_store import TableStore
from tests.support.desk_by_hand import ReferenceDesk
from tests.support.failures import stop_at_publication
from tests.support.small_shop import make_return_requests, make_rows, small_shop_tables
from tests.support.tables import (
    add_file,
    assert_matches_sql,
    to_multiset,
    list_file_mtimes,
    collect_records,
    collect_tuples,
    write_tables,
)

RENTAL_COLUMNS = (
    "rental_id",
    "rental_date",
    "inventory_id",
    "customer_id",
    "staff_id",
    "return_date",
)


@pytest.fixture
def shop_with_log(spark, tmp_path):
    return lambda requests: write_tables(
        tmp_path / "source", **small_shop_tables(), desk_request=requests
    )


def without_nulls(row: dict) -> dict:
    return {name: value for name, value in row.items() if value is not None}


def test_log_replay_matches_sequential_reference_after_partial_run_and_failure(
    spark, awkward, awkward_rows, target
):
    source_mtimes = list_file_mtimes(awkward)
    partial_responses = collect_records(
        desk.apply_authorized_requests(spark, awkward, target, through=1200)
    )
    assert max(response["request_id"] for response in partial_responses) == 1200
    with stop_at_publication(4):
        desk.apply_authorized_requests(spark, awkward, target)
    responses = collect_records(
        desk.apply_authorized_requests(spark, awkward, target).drop("request_type")
    )

    reference = ReferenceDesk(awkward_rows)
    expected = reference.run(awkward_rows["desk_request"])
    assert len({response["status"] for response in expected.values()}) == 7
    assert sorted(map(without_nulls, responses), key=lambda row: row["request_id"]) == [
        without_nulls({"request_id": request_id, **response})
        for request_id, response in expected.items()
    ]

    def read_stored_rows(name, *columns):
        return sorted(
            collect_tuples(TableStore(spark, target).read(name).select(*columns))
        )

    def get_reference_rows(table, *columns):
        return sorted(tuple(row[name] for name in columns) for row in table.values())

    assert read_stored_rows("rental", *RENTAL_COLUMNS) == get_reference_rows(
        reference.rentals, *RENTAL_COLUMNS
    )
    assert read_stored_rows(
        "inventory", "inventory_id", "last_update"
    ) == get_reference_rows(reference.copies, "inventory_id", "last_update")
    assert (
        read_stored_rows(
            "new_rental_customer", "customer_id", "address_id", "city_id", "country_id"
        )
        == reference.new_accounts
    )
    assert read_stored_rows("new_address", "address_id", "city_id") == [
        account[1:3] for account in reference.new_accounts
    ]
    assert read_stored_rows("new_city", "city_id", "country_id") == list(
        reference.country_of_new_city.items()
    )
    assert (
        read_stored_rows("new_country", "country_id", "country")
        == reference.countries[len(ReferenceDesk(awkward_rows).countries) :]
    )
    assert list_file_mtimes(awkward) == source_mtimes


def test_process_returns_handles_every_status(spark, shop_with_log, target):
    source = shop_with_log(
        make_return_requests(
            (1, 5, "2023-05-03 20:00"),
            (2, 5, "2023-05-01 10:00"),
            (3, 1, "2023-05-03 20:00"),
            (4, 999, "2023-05-03 20:00"),
            (5, 6, "2023-11-18 10:00"),
            (6, 6, "2023-11-17 10:00"),
        )
    )
    assert sorted(collect_tuples(desk.process_returns(spark, source, target))) == [
        (1, 5, "ok", 2, Decimal("5.98")),
        (2, 5, "already_returned", None, None),
        (3, 1, "already_returned", None, None),
        (4, 999, "unknown_rental", None, None),
        (5, 6, "fee_overflow", None, None),
        (6, 6, "ok", 200, Decimal("998.00")),
    ]
    store = TableStore(spark, target)
    return_dates = dict(
        collect_tuples(store.read("rental").select("rental_id", "return_date"))
    )
    assert (return_dates[1], return_dates[5]) == (
        datetime(2005, 5, 26, 9),
        datetime(2023, 5, 3, 20),
    )
    assert dict(
        collect_tuples(store.read("inventory").select("inventory_id", "last_update"))
    ) == {
        1: datetime(2022, 1, 1),
        2: datetime(2023, 5, 3, 20),
        50: datetime(2023, 11, 17, 10),
    }
    legacy_df = desk.process_returns_as_written(spark, source).filter("status = 'ok'")
    assert sorted(collect_tuples(legacy_df)) == [
        (1, 5, "ok", Decimal("0.00")),
        (5, 6, "ok", None),
    ]


@pytest.mark.parametrize(
    ("rental", "status"), [(1, "already_returned"), (6, "fee_overflow")]
)
def test_strict_returns_raise_without_writing(
    spark, shop_with_log, target, rental, status
):
    source = shop_with_log(
        make_return_requests(
            (1, 5, "2023-05-03"), (2, 999, "2023-05-03"), (3, rental, "2025-01-01")
        )
    )
    with pytest.raises(RowsRejectedError, match=f"request_id 3 .* {status}"):
        desk.process_returns(spark, source, target, strict=True)
    assert not any(
        map(TableStore(spark, target).exists, ("rental", "inventory", "closing"))
    )


def test_strict_country_lookup_raises_only_on_ambiguous_name(spark, shop_with_log):
    source = shop_with_log(
        make_rows("request_id request_type country_name", (1, "insert_customer", "Ir"))
    )
    assert collect_tuples(desk.lookup_signup_country(spark, source, strict=True)) == [
        (1, "found", 1, 3)
    ]
    add_file(source, "city", make_rows("city_id country_id country", (9, 9, "Ir")))
    with pytest.raises(RowsRejectedError, match="ambiguous"):
        desk.lookup_signup_country(spark, source, strict=True)


def test_get_or_create_places_appends_and_preserves_existing_rows(
    spark, shop_with_log, target
):
    columns = "request_id request_type city_name country_name"
    source = shop_with_log(
        make_rows(
            columns,
            (1, "insert_customer", "Lisk", "Osk"),
            (2, "insert_customer", "Vael", "Ir"),
        )
    )
    assert collect_tuples(desk.onboard_cities_as_written(spark, source)) == [
        (4, "Lisk", None, 1)
    ]
    desk.get_or_create_places(spark, source, target)
    add_file(
        source,
        "desk_request",
        make_rows(columns, (3, "insert_customer", "Mard", "Osk")),
    )
    assert_matches_sql(
        desk.get_or_create_places(spark, source, target), source, check_sql.ADDED_PLACES
    )
    existing_cities = [tuple(city.values()) for city in small_shop_tables()["city"]]
    store = TableStore(spark, target)
    assert sorted(collect_tuples(store.read("city"))) == [
        *existing_cities,
        (4, "Lisk", 4, "Osk"),
        (5, "Mard", 4, "Osk"),
    ]
    assert sorted(collect_tuples(store.read("country"))) == [
        (1, "Tesk"),
        (2, "Ulm"),
        (3, "Ir"),
        (4, "Osk"),
    ]


def test_rental_ids_increment_across_runs_and_invalid_dates_are_quarantined(
    spark, shop_with_log, target
):
    columns = "request_id request_type rental_date"
    source = shop_with_log(
        make_rows(
            columns,
            (1, "register_rental", "2024-01-05"),
            (2, "register_rental", "soon"),
        )
    )
    desk.record_rentals(spark, source, target)
    add_file(
        source,
        "desk_request",
        make_rows(
            columns, (1, "register_rental", "2024-01-05"), (3, "register_rental", None)
        ),
    )
    assert_matches_sql(
        desk.record_rentals(spark, source, target), source, check_sql.RENTAL_ANSWERS
    )
    store = TableStore(spark, target)
    assert sorted(
        collect_tuples(store.read("new_rental").select("rental_id", "return_date"))
    ) == [(7, None), (8, None)]
    assert collect_tuples(
        store.read("quarantine_rental_request").select("request_id", "typed_date")
    ) == [(2, "soon")]
    with pytest.raises(LocationError):
        desk.process_returns(spark, source, target)


def test_flagged_and_clear_requests_are_written_to_separate_tables(
    spark, shop_with_log, target
):
    columns = "request_id request_type inventory_id customer_id staff_id"
    requests = [
        (request_id, "register_rental", inventory_id, 1, 1)
        for request_id, inventory_id in enumerate((1, 1, 2))
    ]
    source = shop_with_log(make_rows(columns, *requests))
    for _ in range(2):
        desk.screen_rental_requests(spark, source, target)
    store = TableStore(spark, target)
    assert collect_tuples(store.read("clear_request").select("request_id")) == [(0,)]
    flagged_df = store.read("flagged_request").select(
        "request_id", "asked_before", "copy_out"
    )
    assert sorted(collect_tuples(flagged_df)) == [(1, True, False), (2, False, True)]


def test_merge_applies_requests_exactly_once_after_partial_run_and_failure(
    spark, awkward, target
):
    first_version = to_multiset(
        desk.merge_rental_changes(spark, awkward, target, through=900)
    )
    with stop_at_publication(2):
        desk.merge_rental_changes(spark, awkward, target)
    assert (
        to_multiset(TableStore(spark, target).read("rental").select(*RENTAL_COLUMNS))
        == first_version
    )
    for _ in range(2):
        assert_matches_sql(
            desk.merge_rental_changes(spark, awkward, target),
            awkward,
            check_sql.MERGED_RENTALS,
        )


def test_late_fee_posting_is_idempotent(spark, shop_with_log, target):
    source = shop_with_log(make_return_requests((1, 5, "2023-05-03 20:00")))
    desk.late_fee_payments(spark, source, target)
    add_file(
        source,
        "desk_request",
        make_return_requests((2, 5, "2023-05-09"), (3, 6, "2023-05-03 20:00")),
    )
    for _ in range(2):
        fees_df = desk.late_fee_payments(spark, source, target).select(
            "rental_id", "amount"
        )
        assert sorted(collect_tuples(fees_df)) == [
            (5, Decimal("5.98")),
            (6, Decimal("9.98")),
        ]
        assert TableStore(spark, target).count("payment") == 5 + 2


def test_returns_load_into_existing_warehouse_exactly_once_after_failure(
    spark, shop_with_log, target, tmp_path
):
    source = shop_with_log(make_return_requests((1, 5, "2023-05-03 20:00")))
    warehouse_dir = tmp_path / "warehouse"
    warehouse.refresh_snowflake(spark, source, warehouse_dir)
    with stop_at_publication(4):
        desk.returns_to_sales(spark, source, target, warehouse_dir)
    for _ in range(2):
        revenue_df = desk.returns_to_sales(spark, source, target, warehouse_dir)
        assert_matches_sql(revenue_df, source, check_sql.REVENUE_OF_RETURNS)
    warehouse_store = TableStore(spark, warehouse_dir)
    assert (
        warehouse_store.count("dim_time"),
        warehouse_store.count("fact_rental"),
    ) == (4 + 1, 4 + 2)
    assert TableStore(spark, target).count("payment") == 5 + 1


def test_misplaced_signups_include_cities_added_by_earlier_requests(
    spark, shop_with_log
):
    places = [
        ("Vael", "Ulm"),
        ("Vael", "Ir"),
        ("Lisk", "Osk"),
        ("Lisk", "Ulm"),
        ("Mard", None),
        ("Mard", "Ulm"),
    ]
    requests = [
        (request_id, "insert_customer", *place)
        for request_id, place in enumerate([*places, ("Orn", None)])
    ]
    result_df = desk.misplaced_signups(
        spark,
        shop_with_log(
            make_rows("request_id request_type city_name country_name", *requests)
        ),
    )
    assert sorted(collect_tuples(result_df)) == [
        (1, "Vael", "Ir", 2, "Ulm", "other_country"),
        (3, "Lisk", "Ulm", 4, "Osk", "other_country"),
        (5, "Mard", "Ulm", 5, None, "no_country"),
    ]


def test_legacy_signup_rejects_new_city_with_ambiguous_country(spark, shop_with_log):
    requests = [
        (1, "insert_customer", "Lisk", "Ir"),
        (2, "insert_customer", "Lisk", "Ulm"),
    ]
    source = shop_with_log(
        make_rows("request_id request_type city_name country_name", *requests)
    )
    add_file(source, "city", make_rows("city_id country_id country", (9, 9, "Ir")))
    assert collect_tuples(desk.onboard_cities_as_written(spark, source)) == [
        (10, "Lisk", 2, 2)
    ]


def test_signup_sets_last_update_to_current_timestamp(spark, shop_with_log):
    (account,) = collect_records(
        desk.onboard_customers(
            spark, shop_with_log([{"request_id": 1, "request_type": SIGN_UP}])
        )
    )
    assert abs(account["last_update"] - datetime.now()).days < 2


def test_searches_without_results_check_wildcards_against_max_title_length(
    spark, shop_with_log
):
    search_texts = [
        "hero",
        "herro",
        "herro",
        "",
        "%",
        "_" * 14,
        "%" + "_" * 15,
        r"\_",
        None,
    ]
    requests = make_rows(
        "request_id request_type search_text",
        *((i, "search_movie", text) for i, text in enumerate(search_texts)),
    )
    result_df = desk.searches_without_results(spark, shop_with_log(requests))
    assert sorted(collect_tuples(result_df)) == [
        ("%" + "_" * 15, 1),
        (r"\_", 1),
        ("herro", 2),
    ]


def test_inventory_timestamp_update_refuses_to_overwrite_source(spark, shop):
    with pytest.raises(LocationError):
        desk.stamp_returned_copies(spark, shop, f"{shop}/inventory.parquet")


@pytest.mark.parametrize(
    ("text", "films"),
    [("aCTION", [1, 2]), (r"\%", [3]), ("%", [1, 2, 3, 4]), ("h_r%o", [1]), (None, [])],
)
def test_film_search_is_consistent_in_python_and_sql(spark, shop, text, films):
    register_sql_functions(Source(spark, shop)["film"])
    for result_df in (
        desk.search_films(spark, shop, text),
        spark.sql("SELECT * FROM search_movie(?)", [text]),
    ):
        assert sorted(row["film_id"] for row in collect_records(result_df)) == films


def test_late_fee_sql_function_matches_job_output(spark, awkward):
    source = Source(spark, awkward)
    register_sql_functions(source["film"])
    returned_df = with_rental_rate(
        source, source["rental"].filter("return_date IS NOT NULL")
    )
    sql_fees_df = returned_df.selectExpr(
        "rental_id", "late_fee(rental_date, return_date, rental_rate)"
    )
    assert to_multiset(sql_fees_df) == to_multiset(
        desk.late_fees(spark, awkward).select("rental_id", "fee")
    )


def test_ad_hoc_sql_can_access_source_tables_functions_and_warehouse(
    spark, shop, target
):
    warehouse.refresh_snowflake(spark, shop, target)
    query = """
        SELECT category_name, sum(amount)
        FROM search_movie('action') JOIN fact_rental USING (film_id) JOIN film_category USING (film_id)
        GROUP BY ALL ORDER BY ALL"""
    revenue_df = desk.run_sql(spark, shop, query, [target])
    assert collect_tuples(revenue_df) == [
        ("Drama", Decimal("0.99")),
        ("Heist", Decimal("8.98")),
    ]


def test_customer_lookup_requires_exact_name_match(spark, shop):
    assert [
        desk.find_customers_by_name(spark, shop, name).count()
        for name in ("Ana", "ana", "Ana ")
    ] == [1, 0, 0]

"""Tests for revisions to films, stores and cities that arrive after the initial load."""

from datetime import datetime
from decimal import Decimal

from reelmart import warehouse
from reelmart.sources.table_store import TableStore
from reelmart.warehouse.check_sql import DIMENSION_HISTORY
from tests.support.small_shop import DRAMA, HEIST, make_rows
from tests.support.tables import (
    add_file,
    assert_matches_sql,
    collect_tuples,
    write_tables,
)

FILM_REVISION_COLUMNS = "revision_id changed_at deleted film_id title categories"
STORE_REVISION_COLUMNS = "revision_id changed_at deleted store_id city_id"
CITY_REVISION_COLUMNS = "revision_id changed_at deleted city_id city country_id country"
FEBRUARY, MARCH, APRIL, MAY = (datetime(2024, month, 1) for month in range(2, 6))


def test_validity_periods_track_updates_and_deletes(spark, own_shop):
    no_op = (1, FEBRUARY, False, 1, "Action Hero", [DRAMA, HEIST])
    superseded = (3, MARCH, False, 1, "Draft", [])
    deleted = (4, MARCH, True, 1, None, None)
    restored = (2, APRIL, False, 1, "Action Hero", [HEIST])
    add_file(
        own_shop,
        "film_revision",
        make_rows(FILM_REVISION_COLUMNS, no_op, superseded, deleted, restored),
    )
    add_file(
        own_shop,
        "store_revision",
        make_rows(STORE_REVISION_COLUMNS, (1, MARCH, False, 1, 9)),
    )
    renamed_city = (1, FEBRUARY, False, 1, "Orne", 1, "Tesk")
    deleted_city = (2, APRIL, True, 1, None, None, None)
    add_file(
        own_shop,
        "city_revision",
        make_rows(
            CITY_REVISION_COLUMNS,
            renamed_city,
            deleted_city,
            (3, MAY, False, 9, "Lisk", 4, "Osk"),
        ),
    )
    history_df = (
        warehouse.dimension_history(spark, own_shop)
        .filter("row_id = 1")
        .orderBy("table_name", "version")
    )
    assert collect_tuples(history_df.drop("table_name", "row_id")) == [
        (1, None, MARCH, "Action Hero", "Heist", None, None),
        (2, APRIL, None, "Action Hero", "Heist", None, None),
        (1, None, FEBRUARY, None, None, "Orn", "Tesk"),
        (2, FEBRUARY, MARCH, None, None, "Orne", "Tesk"),
        (3, MARCH, MAY, None, None, None, None),
        (4, MAY, None, None, None, "Lisk", "Osk"),
    ]


def test_backdated_revisions_are_merged_into_stored_history(
    spark, awkward_rows, tmp_path, target
):
    revisions = {
        name: table
        for name, table in awkward_rows.items()
        if name.endswith("_revision")
    }
    source = write_tables(
        tmp_path / "source",
        **awkward_rows | {name: table[9:] for name, table in revisions.items()}
    )
    warehouse.dimension_history(spark, source, target)
    for name, table in revisions.items():
        add_file(source, name, table[:9])
    for _ in range(2):
        assert_matches_sql(
            warehouse.dimension_history(spark, source, target),
            source,
            DIMENSION_HISTORY,
        )
        assert TableStore(spark, target).version == 2


def test_film_correction_releases_quarantined_sales_exactly_once(
    spark, own_shop, target
):
    add_file(own_shop, "inventory", make_rows("inventory_id film_id", (60, 4)))
    add_file(
        own_shop,
        "rental",
        make_rows(
            "rental_id inventory_id staff_id return_date", (7, 60, 1, "2023-05-01")
        ),
    )
    add_file(
        own_shop, "payment", make_rows("rental_id amount", (7, "0.99"), (7, "0.99"))
    )
    assert warehouse.release_held_sales(spark, own_shop, target).isEmpty()
    assert TableStore(spark, target).count("quarantine_fact_rental") == 2
    add_file(
        own_shop,
        "film_revision",
        make_rows(FILM_REVISION_COLUMNS, (1, MARCH, False, 4, "No Shelf", [DRAMA])),
    )
    for _ in range(2):
        assert (
            collect_tuples(warehouse.release_held_sales(spark, own_shop, target))
            == [(7, 4, 1, 7, Decimal("0.99"))] * 2
        )
    assert [
        TableStore(spark, target).count(name)
        for name in ("fact_rental", "quarantine_fact_rental")
    ] == [6, 0]


def test_stale_dimension_check_ignores_padding_and_unloaded_rows(spark, own_shop):
    padded = (1, MARCH, False, 1, "Action Hero  ", [DRAMA])
    unloaded = (2, MARCH, False, 4, "Shelved", [DRAMA])
    add_file(
        own_shop, "film_revision", make_rows(FILM_REVISION_COLUMNS, padded, unloaded)
    )
    add_file(
        own_shop,
        "store_revision",
        make_rows(STORE_REVISION_COLUMNS, (1, MARCH, True, 2, 2)),
    )
    assert sorted(collect_tuples(warehouse.stale_dimension_rows(spark, own_shop))) == [
        ("dim_film", 1, "category_name", "Heist", "Drama", False),
        ("dim_store", 2, "city", "Vael", None, True),
        ("dim_store", 2, "country", "Ulm", None, True),
    ]

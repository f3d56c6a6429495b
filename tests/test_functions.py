from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from random import Random
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from reelmart.functions.fees import days_late, due_at
from reelmart.functions.money import overflows, sum_amounts
from reelmart.functions.text import matches_search, exceeds_length
from reelmart.functions.timestamps import (
    elapsed_days,
    hour_start,
    ceil_to_date,
    parse_timestamp,
    resolve_job_timestamp,
    timestamp_literal,
)
from reelmart.operators.matching import MAX_BROADCAST_BYTES, search_join
from tests.support.desk_by_hand import matches_like
from tests.support.tables import make_df, collect_tuples

TITLES_SCHEMA = "id bigint, title string"


def evaluate_expression(spark, expression):
    return collect_tuples(spark.range(1).select(expression))[0][0]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("2024-01-05", datetime(2024, 1, 5)),
        ("  2024-02-29T23:59:59.25 ", datetime(2024, 2, 29, 23, 59, 59, 250_000)),
        ("2023-03-12 02:30:00", datetime(2023, 3, 12, 2, 30)),
        ("2023-02-29", None),
        ("2024-01-05 24:00:00", None),
        ("2024-01-05 10:00", None),
        ("2024-01-05 10:00:00+01:00", None),
        ("2024-01-05\n", None),
        ("0000-01-01", None),
        ("now", None),
    ],
)
def test_parse_timestamp(spark, text, expected):
    assert evaluate_expression(spark, parse_timestamp(F.lit(text))) == expected


@pytest.mark.parametrize(
    ("out", "whole_days", "late"),
    [
        (timedelta(hours=-47), -1, 0),
        (timedelta(hours=72), 3, 0),
        (timedelta(hours=96, microseconds=-1), 3, 0),
        (timedelta(hours=96), 4, 1),
    ],
)
def test_days_late_uses_elapsed_time_when_rental_starts_in_dst_gap(
    spark, out, whole_days, late
):
    start = datetime(2023, 3, 12, 2, 30)
    rented_at = timestamp_literal(start)
    returned_at = timestamp_literal(start + out)
    assert (
        evaluate_expression(spark, elapsed_days(rented_at, returned_at)) == whole_days
    )
    assert evaluate_expression(spark, days_late(rented_at, returned_at)) == late
    assert evaluate_expression(spark, due_at(rented_at)) == start + timedelta(days=3)


def test_timestamp_truncation_and_date_ceiling(spark):
    assert evaluate_expression(
        spark, hour_start(timestamp_literal("2023-03-12 02:30"))
    ) == datetime(2023, 3, 12, 2)
    assert evaluate_expression(
        spark, ceil_to_date(timestamp_literal("2023-05-01"))
    ) == date(2023, 5, 1)
    assert evaluate_expression(
        spark, ceil_to_date(timestamp_literal("2023-05-01 00:00:00.000001"))
    ) == date(2023, 5, 2)


def test_job_timestamp_is_resolved_once_in_session_time_zone(spark):
    now = resolve_job_timestamp(spark)
    first = evaluate_expression(spark, now)
    second = evaluate_expression(spark, now)
    session_tz = ZoneInfo(spark.conf.get("spark.sql.session.timeZone"))
    assert first == second
    assert abs(
        datetime.now(UTC).astimezone(session_tz).replace(tzinfo=None) - first
    ) < timedelta(minutes=5)


def test_overflow_is_checked_after_rounding(spark):
    values_df = make_df(
        spark, "value decimal(9,3)", [("999.994",), ("999.995",), ("-1000",), (None,)]
    )
    assert collect_tuples(values_df.select(overflows("value"))) == [
        (False,),
        (True,),
        (True,),
        (False,),
    ]


def test_totals_are_exact_and_zero_when_empty(spark):
    amounts_df = spark.range(100_000).select(F.lit(Decimal("999.99")).alias("amount"))
    assert collect_tuples(amounts_df.agg(sum_amounts("amount"))) == [
        (Decimal("99999000.00"),)
    ]
    assert collect_tuples(amounts_df.limit(0).agg(sum_amounts("amount"))) == [(0,)]


def test_length_check_ignores_only_trailing_spaces(spark):
    texts_df = make_df(spark, "text string", [("🎞🎞",), ("ab   ",), (" ab",), ("ab\t",)])
    assert collect_tuples(texts_df.select(exceeds_length("text", 2))) == [
        (False,),
        (False,),
        (True,),
        (True,),
    ]


@pytest.mark.parametrize(
    "text",
    ["ACTION", "", None, "%", r"\%", "o_l", "in \\", r"\\E", "🎞", "it's", "${x}", "퟿"],
)
def test_search_predicate_matches_reference_implementation(spark, text):
    titles = [
        "Reaction",
        "",
        None,
        "two\nlines",
        "ends in %",
        "ends in % too",
        "\\E",
        "a🎞",
        "It's ${x}",
    ]
    result_df = make_df(spark, "title string", [(title,) for title in titles]).filter(
        matches_search("title", text)
    )
    assert collect_tuples(result_df) == [
        (title,) for title in titles if matches_like(title, text)
    ]


def test_many_wildcards_do_not_backtrack(spark):
    assert (
        evaluate_expression(spark, matches_search(F.lit("a" * 3000), "a%" * 30 + "b"))
        is False
    )


@pytest.mark.parametrize(
    "max_broadcast_bytes", [MAX_BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"]
)
def test_search_join_matches_reference_implementation(spark, max_broadcast_bytes):
    rng = Random(5)

    def generate_strings(count, max_length):
        return {
            "".join(rng.choices("aaabbE%_\\\n.🎞", k=rng.randint(0, max_length)))
            for _ in range(count)
        }

    searches = generate_strings(300, 6)
    titles = generate_strings(200, 14)
    searches_df = make_df(spark, "search string", zip(searches))
    titles_df = make_df(spark, TITLES_SCHEMA, enumerate(titles))
    result_df = search_join(
        searches_df, "search", titles_df, "id", "title", max_broadcast_bytes
    ).drop("id")
    assert sorted(collect_tuples(result_df)) == sorted(
        (s, title) for s in searches for title in titles if matches_like(title, s)
    )


@pytest.mark.parametrize(
    "max_broadcast_bytes", [MAX_BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"]
)
def test_search_join_matches_end_of_long_titles_without_copying_per_fragment(
    spark, max_broadcast_bytes
):
    titles_df = spark.range(20).selectExpr(
        "id", "array_join(sequence(id, id + 4000), '-') AS title"
    )
    searches_df = make_df(spark, "search string", [("4018-4019",), ("19-%-4018",)])
    result_df = search_join(
        searches_df, "search", titles_df, "id", "title", max_broadcast_bytes
    ).drop("title")
    assert sorted(collect_tuples(result_df)) == [
        ("19-%-4018", 18),
        ("19-%-4018", 19),
        ("4018-4019", 19),
    ]

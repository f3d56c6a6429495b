from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from reelmart.operators.changes import (
    get_or_create,
    insert_missing,
    insert_returning,
    insert_skip_conflicts,
    update_by_key,
)
from reelmart.operators.constraints import Constraints, with_violation_reasons
from reelmart.operators.lookups import lookup_first, lookup_scalar
from reelmart.operators.multisets import find_missing_copies, replicate_rows
from reelmart.operators.ordering import assign_sequential_keys, running_totals
from reelmart.operators.pairs import find_frequent_pairs
from reelmart.operators.sessions import sessionize
from tests.support.tables import to_multiset, make_df, collect_tuples

pytestmark = pytest.mark.usefixtures("many_partitions")

KEY_VALUE_SCHEMA = "key bigint, value string"


@pytest.mark.parametrize("partitions", [1, 7])
def test_keys_are_sequential_regardless_of_partitioning(spark, partitions):
    pairs = [
        (group, member)
        for group in (-(2**40), 3, 2**50)
        for member in range(400 if group == 3 else 5)
    ]
    df = make_df(
        spark, "team bigint, member int", Random(1).sample(pairs, len(pairs))
    ).repartition(partitions)
    keyed_df = assign_sequential_keys(df, "key", ["team", "member"], start=2**33)
    assert sorted(collect_tuples(keyed_df)) == [
        (*pair, key) for key, pair in enumerate(pairs, 2**33)
    ]


def test_rejected_rows_do_not_consume_keys(spark):
    df = make_df(spark, "arrival int, good boolean", [(1, True), (2, False), (3, True)])
    keyed_df = insert_returning(
        make_df(spark, KEY_VALUE_SCHEMA, [(-8, "")]),
        df,
        "key",
        ["arrival"],
        F.col("good"),
    )
    assert sorted(collect_tuples(keyed_df)) == [
        (1, True, -7),
        (2, False, None),
        (3, True, -6),
    ]


def test_only_insert_skip_conflicts_deduplicates_within_batch(spark):
    target_df = make_df(spark, KEY_VALUE_SCHEMA, [(1, "old")])
    batch_df = make_df(spark, KEY_VALUE_SCHEMA, [(1, "a"), (2, "c"), (2, "b")])
    assert sorted(collect_tuples(insert_missing(target_df, batch_df, ["key"]))) == [
        (2, "b"),
        (2, "c"),
    ]
    assert collect_tuples(
        insert_skip_conflicts(target_df, batch_df, ["key"], ["value"])
    ) == [(2, "b")]


def test_update_by_key_can_set_null_and_ignores_unmatched_keys(spark):
    target_df = make_df(spark, KEY_VALUE_SCHEMA, [(1, "a"), (2, "b"), (3, "c")])
    updates_df = make_df(
        spark, KEY_VALUE_SCHEMA, [(1, "x"), (2, None), (9, "y"), (None, "z")]
    )
    assert sorted(collect_tuples(update_by_key(target_df, updates_df, ["key"]))) == [
        (1, "x"),
        (2, None),
        (3, "c"),
    ]


def test_get_or_create_reuses_keys_except_for_null_values(spark):
    target_df = make_df(spark, KEY_VALUE_SCHEMA, [(4, "old"), (2, "old"), (7, None)])
    df = make_df(
        spark,
        "arrival int, value string",
        enumerate(["zed", None, "old", "abe", "zed", None]),
    )
    assert [
        row[2:]
        for row in sorted(
            collect_tuples(get_or_create(target_df, df, "value", "key", "arrival"))
        )
    ] == [
        (8, True),
        (9, True),
        (2, False),
        (10, True),
        (8, False),
        (11, True),
    ]


def test_lookups_handle_zero_one_and_multiple_matches(spark):
    lookup_df = make_df(
        spark, KEY_VALUE_SCHEMA, [(1, "a"), (2, "c"), (2, "b"), (None, "n")]
    )
    df = make_df(spark, "key bigint", [(1,), (2,), (3,), (None,)])
    assert set(collect_tuples(lookup_first(df, lookup_df, ["key"], ["value"]))) == {
        (1, "a"),
        (2, "b"),
        (3, None),
        (None, None),
    }
    scalars_df = lookup_scalar(df, lookup_df, ["key"], "value")
    assert set(collect_tuples(scalars_df)) == {
        (1, 1, "a"),
        (2, 2, None),
        (3, 0, None),
        (None, 0, None),
    }


def test_violation_reasons_list_every_failed_constraint(spark):
    constraints = Constraints(
        ("key",), ("name",), {"name": 2}, {"price": "decimal(3,2)"}, {"owner": "owners"}
    )
    df = make_df(
        spark,
        "key int, name string, price decimal(6,2), owner int",
        [
            (1, "ab  ", "9.99", None),
            (2, "abc", "10", 1),
            (2, None, None, 1),
            (None, "a", "1", 5),
        ],
    )
    validated_df = with_violation_reasons(
        df, constraints, {"owners": make_df(spark, "owner int", [(1,)])}.get
    )
    assert {reason for *_, reason in collect_tuples(validated_df)} == {
        None,
        "name is longer than 2; price does not fit decimal(3,2); key is repeated",
        "name is null; key is repeated",
        "key is null; owner is not in owners",
    }


def test_find_missing_copies_returns_multiset_difference(spark):
    desired_rows = [(1, "a")] * 3 + [(2, None)] * 2 + [(3, "c")]
    existing_rows = [(1, "a"), (2, None), (3, "c"), (3, "c"), (4, "d")]
    missing_df = find_missing_copies(
        make_df(spark, KEY_VALUE_SCHEMA, existing_rows),
        make_df(spark, KEY_VALUE_SCHEMA, desired_rows),
    )
    assert {row[:2]: row[2] for row in collect_tuples(missing_df)} == Counter(
        desired_rows
    ) - Counter(existing_rows)


def test_replicate_rows_distributes_large_counts_across_tasks(spark):
    counts = {"none": 0, "one chunk": 10, "many": 1005}
    replicated_df = replicate_rows(
        make_df(spark, "name string, copies bigint", counts.items()), chunk=10
    )
    assert to_multiset(replicated_df) == Counter(
        (name, copy_index)
        for name, count in counts.items()
        for copy_index in range(count)
    )
    tasks_df = (
        replicated_df.withColumn("task", F.spark_partition_id())
        .filter("name = 'many'")
        .select("task")
    )
    assert len(to_multiset(tasks_df)) >= min(2, spark.sparkContext.defaultParallelism)


@pytest.mark.parametrize("max_window_rows", [20, 10_000])
def test_running_totals_match_reference_implementation(spark, max_window_rows):
    rng = Random(2)
    rows = [
        (rng.choice([0, 1, step]), step, rng.randint(-5, 5), rng.randint(0, 999))
        for step in range(600)
    ]
    expected = []
    running_sums = Counter()
    running_mins = {}
    for key, step, change, value in reversed(rows):
        running_sums[key] += change
        running_mins[key] = min(value, running_mins.get(key, value))
        expected.append((key, step, running_sums[key], running_mins[key]))
    df = make_df(spark, "key int, step int, change bigint, value int", rows)
    totals_df = running_totals(
        df,
        ["key"],
        [F.desc("step")],
        {"change": F.sum, "value": F.min},
        max_window_rows,
    )
    assert to_multiset(totals_df) == Counter(expected)


def test_sessionize_matches_reference_implementation(spark):
    rng, gap = Random(3), timedelta(minutes=5)
    start = datetime(1969, 12, 31, 20)
    events = sorted(
        (
            rng.randrange(3),
            start
            + timedelta(minutes=rng.randrange(600), microseconds=rng.randrange(2)),
        )
        for _ in range(400)
    )
    expected = []
    for key, event_time in events:
        if expected and expected[-1][0] == key and event_time - expected[-1][2] <= gap:
            expected[-1] = (key, expected[-1][1], event_time, expected[-1][3] + 1)
        else:
            expected.append((key, event_time, event_time, 1))
    sessions_df = sessionize(
        make_df(spark, "key int, moment timestamp_ntz", events),
        ["key"],
        "moment",
        gap.seconds,
    )
    assert sorted(collect_tuples(sessions_df)) == expected


@pytest.mark.parametrize("small_basket", [1, 6, 1000])
def test_frequent_pairs_match_brute_force(spark, small_basket):
    rng = Random(4)
    sizes = [90, 70, 30, *rng.choices(range(1, 12), k=60)]
    basket_items = [
        (basket, int(100 ** rng.random()))
        for basket, size in enumerate(sizes)
        for _ in range(size)
    ]
    baskets_by_item = defaultdict(set)
    for basket, item in basket_items:
        baskets_by_item[item].add(basket)
    expected = [
        (
            a,
            b,
            pair_count,
            pytest.approx(
                pair_count
                * len(sizes)
                / (len(baskets_by_item[a]) * len(baskets_by_item[b]))
            ),
        )
        for a, b in combinations(sorted(baskets_by_item), 2)
        if (pair_count := len(baskets_by_item[a] & baskets_by_item[b])) > 1
    ]
    pairs_df = find_frequent_pairs(
        make_df(spark, "basket int, item bigint", basket_items),
        ["basket"],
        small_basket,
        tile=4,
    )
    assert sorted(collect_tuples(pairs_df)) == expected


def test_frequent_pairs_avoid_pair_explosion_for_large_basket(spark):
    large_basket_df = spark.range(200_000).selectExpr("0 AS basket", "id AS item")
    basket_items_df = large_basket_df.unionByName(
        make_df(spark, "basket int, item bigint", [(1, 5), (1, 6)])
    )
    singletons_df = spark.range(200_000).selectExpr(
        "CAST(id + 2 AS int) AS basket", "id AS item"
    )
    assert [
        row[:3]
        for row in collect_tuples(
            find_frequent_pairs(basket_items_df.unionByName(singletons_df), ["basket"])
        )
    ] == [(5, 6, 2)]

import math
from collections import Counter
from itertools import groupby
from operator import itemgetter
from random import Random

import pytest
from pyspark.sql import functions as F

from reelmart.llm import jobs
from reelmart.llm.mixing import (
    MAX_RUNS,
    TOLERANCE,
    allocate_copies,
    assign_cyclic_weights,
    explode_copies,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.plans import assert_scalable, get_physical_plan, plans_of_writes
from tests.support.tables import to_multiset, make_df, collect_records, collect_tuples


def compute_reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
        remaining_budget = 1.5 * sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        capped_targets = {
            source: 2 * sizes[source]
            for source, share in shares.items()
            if share > 2 * sizes[source]
        }
        if not capped_targets:
            return targets | shares
        targets |= capped_targets


def assert_meets_targets(rows):
    source_sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in rows:
        source_sizes[row["source"]] += row["size"]
        sampled_sizes[row["source"]] += row["taken"]
        max_doc_sizes[row["source"]] = max(max_doc_sizes[row["source"]], row["size"])
    targets = compute_reference_targets(source_sizes)
    for row in rows:
        assert (row["source_size"], row["target"]) == (
            source_sizes[row["source"]],
            pytest.approx(targets[row["source"]]),
        )
        assert row["copies"] <= 2 and row["taken"] == row["copies"] * row["size"]
    assert all(
        abs(sampled_sizes[source] - target) <= max_doc_sizes[source] / 2 + 1e-6
        for source, target in targets.items()
    )


def run_allocation(docs, **options):
    return allocate_copies(
        docs,
        assign_cyclic_weights(docs, (5, 2, 1)),
        **{"budget": 1.5, "size": F.col("words"), **options},
    )


def test_job_counts_words_and_meets_targets_without_python_udfs(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 100_000),
        *(generate_text(seed, seed * 13 % 900) for seed in range(400)),
    ]
    with plans_of_writes() as plans:
        result = jobs.source_mix(spark, write_corpus(tmp_path, texts))
    rows = collect_records(result)
    expected_sizes = {
        doc_id: len((text or "").encode().split())
        for doc_id, text, *_ in make_document_rows(texts)
    }
    assert {row["doc_id"]: row["size"] for row in rows} == expected_sizes
    assert_meets_targets(rows)
    assert_scalable(*plans, get_physical_plan(result))


def test_mix_with_skewed_and_empty_sources_is_independent_of_partitioning(
    spark, many_partitions
):
    rng = Random(2)
    sources = rng.choices(
        ["hot", "é", "Z", "a", "", None, "tiny"], [60, 10, 9, 8, 7, 6, 0.1], k=30_000
    )
    rows = [
        (doc_id, source, rng.randrange(1, 60)) for doc_id, source in enumerate(sources)
    ] + [(-1, "silent", None)]
    docs = make_df(spark, "doc_id long, source string, words long", rows)
    baseline = run_allocation(docs).toArrow()
    assert_meets_targets(collect_records(baseline))
    assert to_multiset(run_allocation(docs.repartition(5))) == to_multiset(baseline)


def test_inclusion_probability_is_proportional_to_preference_and_capped_at_one(spark):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id",
        "'web' AS source",
        "10 AS words",
        "IF(id < 20, 100, IF(id % 2 = 0, 3, 1)) AS liking",
    )
    sampled_df = run_allocation(docs, budget=0.4, preference=F.col("liking"))
    rates = dict(collect_tuples(sampled_df.groupBy("liking").agg(F.avg("copies"))))
    assert rates == {
        100: 1,
        3: pytest.approx(0.6, abs=0.02),
        1: pytest.approx(0.2, abs=0.02),
    }
    assert explode_copies(sampled_df).count() == 8_000


def test_handles_ties_null_ids_unweighted_sources_and_conflicting_columns(spark):
    rows = [(1, "a", "x y")] * 2 + [(None, "b", "x"), (2, "c", "x y z")]
    docs = with_conflicting_columns(
        make_df(spark, "doc_id long, source string, text string", rows),
        "unit",
        "plan",
        "Size",
        "rank",
    )
    mixed_df = allocate_copies(
        docs,
        make_df(spark, "source string, weight double", [("a", 1), ("b", 1)]),
        budget=1.1,
    )
    assert to_multiset(
        explode_copies(mixed_df).select("doc_id", "size", "copy", "plan")
    ) == {
        (1, 2, 1, "mine"): 2,
        (1, 2, 2, "mine"): 2,
        (None, 1, 1, "mine"): 1,
        (None, 1, 2, "mine"): 1,
    }


def sample_sequentially(ranked_docs, target):
    """Return the IDs selected by applying the sampling rule sequentially to ``(doc_id, size)`` pairs in rank order."""
    selected_ids, remaining_budget, max_size, candidates = [], target, math.inf, []
    for _ in range(MAX_RUNS):
        if not (
            ranked_docs := [
                (doc_id, size) for doc_id, size in ranked_docs if size <= max_size
            ]
        ):
            break
        doc_id, size = ranked_docs.pop(0)
        while ranked_docs and size < remaining_budget:
            selected_ids = [*selected_ids, doc_id]
            remaining_budget = remaining_budget - size
            doc_id, size = ranked_docs.pop(0)
        candidates += [
            (abs(size - remaining_budget), [*selected_ids, doc_id]),
            (remaining_budget, selected_ids),
        ]
        if min(abs(size - remaining_budget), remaining_budget) <= target * TOLERANCE:
            break
        max_size = remaining_budget
    return set(min(candidates, key=lambda candidate: candidate[0])[1])


def test_oversized_documents_at_sample_cutoff_are_replaced_by_smaller_ones(
    spark, many_partitions
):
    rng = Random(5)
    rows = [
        (doc_id, f"source {doc_id % 30}", int(rng.lognormvariate(5, 1.2)) + 1)
        for doc_id in range(1800)
    ]
    docs = make_df(spark, "doc_id long, source string, words long", rows)
    # With equal preferences, documents are ranked by their random draw.
    random_draw = F.shiftrightunsigned(F.xxhash64(F.lit(0), "doc_id", "words"), 12)
    mixed_rows = collect_records(
        run_allocation(docs, budget=0.25, preference=F.lit(1)).orderBy(
            "source", random_draw
        )
    )
    for _, group in groupby(mixed_rows, key=itemgetter("source")):
        source_rows = list(group)
        target = source_rows[0]["target"]
        expected = sample_sequentially(
            [(row["doc_id"], row["size"]) for row in source_rows], target
        )
        assert {row["doc_id"] for row in source_rows if row["copies"]} == expected
        assert sum(row["taken"] for row in source_rows) == pytest.approx(
            target, rel=0.02
        )


def test_single_document_source_rounds_to_nearest_copy_count(spark):
    targets = {"a": 40, "b": 90, "c": 140, "d": 160}
    docs = make_df(spark, "doc_id long, source string", list(enumerate(targets)))
    weights_df = make_df(spark, "source string, weight double", list(targets.items()))
    mixed_df = allocate_copies(
        docs, weights_df, budget=sum(targets.values()) / 400, size=F.lit(100)
    )
    assert dict(collect_tuples(mixed_df.select("source", "copies"))) == {
        "a": 0,
        "b": 1,
        "c": 1,
        "d": 2,
    }

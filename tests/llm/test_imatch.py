import math
import re
from collections import Counter
from itertools import combinations
from statistics import fmean

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reelmart.llm import imatch, jobs
from reelmart.llm.imatch import (
    IMatchSettings,
    build_lexicon,
    fingerprint_documents,
    estimate_similarity,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support.plans import assert_scalable, get_physical_plan, plans_of_writes
from tests.support.tables import to_multiset, make_df, collect_records, collect_tuples

TEXTS = [generate_text(seed, 300) for seed in range(150)]
IDF_BAND = {"min_idf": 1.5, "max_idf": 4.5}


def terms(text):
    return set(re.findall(r"[^\W_]+", (text or "").lower()))


def brute_force_lexicon():
    frequencies = Counter(term for text in TEXTS for term in terms(text))
    return {
        term
        for term, doc_freq in frequencies.items()
        if 1.5 <= math.log(len(TEXTS) / doc_freq) <= 4.5
    }


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(make_documents_df(spark, TEXTS), **IDF_BAND)


def collect_fingerprints(spark, lexicon, texts):
    docs = with_conflicting_columns(
        make_documents_df(spark, texts),
        "fingerprint",
        "terms",
        "term",
        "digest",
        "found",
    )
    rows = sorted(
        collect_records(fingerprint_documents(docs, lexicon)),
        key=lambda row: row["doc_id"],
    )
    assert {(row["terms"], row["digest"]) for row in rows} == {("mine", "mine")}
    return [row["fingerprint"] for row in rows]


def collect_similarities(spark, pairs):
    similarity_df = make_df(spark, "one string, other string", pairs).select(
        estimate_similarity(F.col("one"), F.col("other"))
    )
    return [value for (value,) in collect_tuples(similarity_df)]


def test_lexicon_contains_exactly_the_terms_in_idf_band(lexicon):
    assert {term % 2**64 for term in lexicon.inline} == {
        xxh64_intdigest(term, 42) for term in brute_force_lexicon()
    }


def test_fingerprint_depends_only_on_set_of_lexicon_terms(spark, lexicon):
    text = TEXTS[0]
    lexicon_terms = brute_force_lexicon()
    matched_terms = sorted(terms(text) & lexicon_terms)
    equivalent_texts = [
        text,
        text.upper() + " typoo",
        "!".join(matched_terms * 2),
        f"{'ba ' * 300_000} {text}",
    ]
    *equivalent, term_removed, term_added = collect_fingerprints(
        spark,
        lexicon,
        [
            *equivalent_texts,
            " ".join(matched_terms[1:]),
            f"{text} {min(lexicon_terms - terms(text))}",
        ],
    )
    assert (
        len(set(equivalent)) == 1
        and len({equivalent[0], term_removed, term_added}) == 3
    )


@pytest.mark.parametrize(
    ("replaced", "tolerance"), [(0, 0), (10, 0.05), (100, 0.1), (300, 0.03)]
)
def test_similarity_approximates_jaccard_index(spark, lexicon, replaced, tolerance):
    originals = TEXTS[:30]
    lexicon_terms = brute_force_lexicon()
    edited = [
        " ".join(original.split()[replaced:] + replacement.split()[:replaced])
        for original, replacement in zip(TEXTS, TEXTS[-30:])
    ]
    term_set_pairs = [
        (terms(left) & lexicon_terms, terms(right) & lexicon_terms)
        for left, right in zip(originals, edited)
    ]
    mean_jaccard = fmean(
        len(left & right) / len(left | right) for left, right in term_set_pairs
    )
    fingerprints = collect_fingerprints(spark, lexicon, originals + edited)
    assert fmean(
        collect_similarities(spark, zip(fingerprints[:30], fingerprints[30:]))
    ) == pytest.approx(mean_jaccard, abs=tolerance)


def test_out_of_lexicon_texts_get_distinct_fingerprints(spark, lexicon):
    fingerprints = collect_fingerprints(spark, lexicon, EDGE_CASE_TEXTS)
    assert (
        len(set(fingerprints[:3])) == 1
        and len(set(fingerprints)) == len(EDGE_CASE_TEXTS) - 2
    )
    assert collect_similarities(
        spark,
        [
            (fingerprints[0], fingerprints[1]),
            (fingerprints[0], fingerprints[3]),
            (fingerprints[3], fingerprints[4]),
        ],
    ) == [1, 0, 0]


def test_lexicon_is_unchanged_when_a_third_of_rows_are_duplicates(spark, lexicon):
    assert set(
        build_lexicon(
            make_documents_df(spark, TEXTS + TEXTS[:1] * 75), **IDF_BAND
        ).inline
    ) == set(lexicon.inline)


@pytest.mark.parametrize("bitmap_words", [None, 1])
def test_detects_duplicates_without_shuffle_join(
    spark, lexicon, configure, monkeypatch, bitmap_words
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    if bitmap_words:
        monkeypatch.setattr(imatch, "BITMAP_WORDS", bitmap_words)
    with plans_of_writes() as plans:
        actual = build_lexicon(make_documents_df(spark, TEXTS + TEXTS[:40]), **IDF_BAND)
    assert set(actual.inline) == set(lexicon.inline)
    assert not re.search("SortMergeJoin|ShuffledHashJoin", "".join(plans))


@pytest.mark.parametrize("own_words", [0, 3, 30])
def test_large_duplicate_group_remains_similar_to_its_variants(spark, own_words):
    group = [
        f"{TEXTS[0]} {generate_text(seed, own_words)}" for seed in range(1000, 1075)
    ]
    skewed_lexicon = build_lexicon(make_documents_df(spark, TEXTS + group))
    edited = " ".join(TEXTS[0].split()[:200] + TEXTS[1].split()[:100])
    variant, unrelated, *members = collect_fingerprints(
        spark, skewed_lexicon, [edited, TEXTS[2], *group]
    )
    assert min(collect_similarities(spark, zip(members, members[1:]))) > 0.5
    assert (
        min(collect_similarities(spark, [(member, variant) for member in members]))
        > 0.2
    )
    assert (
        max(collect_similarities(spark, [(member, unrelated) for member in members]))
        < 0.2
    )


def test_only_groups_with_at_least_one_percent_of_texts_count_as_one_document(spark):
    # Synthetic near-duplicates: the members of a group share 30 words, and each adds one unique word.
    groups = [
        [
            " ".join(
                [
                    f"own{group}x{member}",
                    *(f"shared{group}x{word}" for word in range(30)),
                ]
            )
            for member in range(size)
        ]
        for group, size in enumerate([20] * 20 + [19] * 20 + [1] * 1220)
    ]
    collapsed_texts = [
        text
        for group in groups
        for text in ([" ".join(group)] if len(group) == 20 else group)
    ]
    frequencies = Counter(term for text in collapsed_texts for term in terms(text))
    expected_terms = {
        term
        for term, doc_freq in frequencies.items()
        if 4 <= math.log(len(collapsed_texts) / doc_freq) <= 5
    }
    actual = build_lexicon(
        make_documents_df(spark, [text for group in groups for text in group]),
        min_idf=4,
        max_idf=5,
    )
    assert len(expected_terms) == 20 * 30
    assert (
        len(
            {term % 2**64 for term in actual.inline}
            ^ {xxh64_intdigest(term, 42) for term in expected_terms}
        )
        == 0
    )


def test_fingerprints_are_comparable_across_min_terms_threshold(spark, lexicon):
    known_terms = sorted(brute_force_lexicon())
    unknown_terms = [f"unknown{i}" for i in range(100)]
    texts = [
        " ".join(unknown_terms + added_terms)
        for added_terms in ([], known_terms[:4], known_terms[:5], known_terms[5:25])
    ]
    fingerprints = collect_fingerprints(spark, lexicon, texts)
    assert min(collect_similarities(spark, combinations(fingerprints, 2))) > 0.6


def test_joined_and_inline_lexicons_give_same_fingerprints(spark, lexicon):
    joined_lexicon = build_lexicon(
        make_documents_df(spark, TEXTS), **IDF_BAND, max_inline_terms=10
    )
    texts = [*TEXTS[:9] * 2, *EDGE_CASE_TEXTS]
    assert joined_lexicon.inline is None
    assert collect_fingerprints(spark, joined_lexicon, texts) == collect_fingerprints(
        spark, lexicon, texts
    )


def test_preserves_duplicate_rows_and_null_ids(spark, lexicon):
    docs = make_df(spark, "doc_id long, text string", [(None, "a"), (None, "a")])
    assert list(to_multiset(fingerprint_documents(docs, lexicon)).values()) == [2]


def test_job_avoids_python_udfs_and_document_shuffles(spark, sample):
    with plans_of_writes() as plans:
        plan = get_physical_plan(jobs.document_fingerprints(spark, sample))
    assert_scalable(*plans, plan)
    assert "Exchange" not in plan and "from_json" not in plan


@pytest.mark.parametrize("settings", [{"chains": 0}, {"halvings": 0}, {"halvings": 32}])
def test_rejects_invalid_chain_settings(settings):
    with pytest.raises(ValueError, match="at least one chain"):
        IMatchSettings(**settings)

import re
from collections import Counter
from random import Random

import pytest

from reelmart.llm import jobs
from reelmart.llm.check_sql import REPEATED_PASSAGES
from reelmart.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.failures import losing_shuffle_output
from tests.support.plans import get_physical_plan
from tests.support.tables import make_df, collect_records, collect_tuples


def brute_force_dedup(texts, window):
    word_lists = [(text or "").encode().split() for text in texts]
    ngram_lists = [
        [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for words in word_lists
    ]
    ngram_counts = Counter(ngram for ngrams in ngram_lists for ngram in ngrams)
    for words, ngrams in zip(word_lists, ngram_lists):
        removed_indices = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(window)
        }
        yield len(words), len(removed_indices), [
            word for i, word in enumerate(words) if i not in removed_indices
        ]


def assert_equals_brute_force(spark, texts, window, **options):
    cleaned_rows = collect_records(
        remove_repeated_passages(make_documents_df(spark, texts), window, **options)
    )
    cleaned_rows.sort(key=lambda row: row["doc_id"])
    actual = [
        (row["n_words"], row["n_removed"], (row["text"] or "").encode().split())
        for row in cleaned_rows
    ]
    assert actual == list(brute_force_dedup(texts, window))


def make_overlapping_texts(seed, window):
    """Return texts with overlapping excerpts of one passage, including lengths just below, at and above ``window``."""
    rng = Random(seed)
    passage = generate_text(seed, 12 * window).split()

    def sample_excerpt():
        start = rng.randrange(len(passage))
        return passage[start : start + window + rng.choice([-2, -1, 0, 1, 5, window])]

    return [
        " ".join(
            [
                *sample_excerpt(),
                generate_text(1000 + i, rng.randrange(window)),
                *sample_excerpt(),
            ]
        )
        for i in range(40)
    ]


@pytest.mark.parametrize(
    ("window", "max_bucket"), [(35, 512), (35, 2), (9, 3), (2, 512), (1, 4)]
)
def test_overlapping_passage_removal_matches_brute_force(
    spark, small_batches, window, max_bucket
):
    texts = [
        *make_overlapping_texts(window, window),
        *EDGE_CASE_TEXTS,
        "a " * window,
        "b " * (window + 1),
        "c d e " * 100,
    ]
    assert_equals_brute_force(spark, texts, window, max_bucket=max_bucket)


@pytest.mark.parametrize("max_bucket", [512, 8])
def test_finds_matches_across_factor_boundaries(spark, small_batches, max_bucket):
    rng = Random(3)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(120))) for _ in range(60)]
    assert_equals_brute_force(spark, texts, 16, max_bucket=max_bucket)


def test_handles_high_frequency_passage_and_very_long_text(spark, many_partitions):
    shared_passage = generate_text(1, 50)
    texts = [
        f"{generate_text(seed, 20)} {shared_passage} {generate_text(-seed - 9000, 20)}"
        for seed in range(2, 1500)
    ]
    assert_equals_brute_force(
        spark, [*texts, generate_text(0, 150_000) + " again" * 30_000], 35
    )


def test_preserves_whitespace_in_remaining_text(spark):
    texts = [" keep\tthis\n\nx y  z\nand\r\nthis\n", "x\ny\nz", "  untouched \n", None]
    cleaned_df = remove_repeated_passages(make_documents_df(spark, texts), 3).orderBy(
        "doc_id"
    )
    assert collect_tuples(cleaned_df.select("text", "removed_spans")) == [
        (" keep\tthis\n\nand\r\nthis\n", [{"start": 2, "end": 5}]),
        ("", [{"start": 0, "end": 3}]),
        ("  untouched \n", []),
        (None, []),
    ]


def test_distinguishes_rows_without_unique_ids_and_preserves_columns(spark):
    rows = [(1, "a b c"), (1, "a b c"), (1, "d e f"), (None, "g h i"), (None, "x g h")]
    docs = with_conflicting_columns(
        make_df(spark, "doc_id long, text string", rows),
        "key_high",
        "start",
        "N_WORDS",
        "removed_spans",
    )
    cleaned_df = remove_repeated_passages(docs, 2)
    assert Counter(
        (row["doc_id"], row["text"], row["n_words"], row["key_high"])
        for row in collect_records(cleaned_df)
    ) == {
        (1, "", 3, "mine"): 2,
        (1, "d e f", 3, "mine"): 1,
        (None, "i", 3, "mine"): 1,
        (None, "x ", 3, "mine"): 1,
    }


def test_job_matches_reference_sql_on_edge_cases(spark, tmp_path):
    corpus = write_corpus(tmp_path, [*EDGE_CASE_TEXTS, *make_overlapping_texts(5, 35)])
    assert_matches_sql(jobs.repeated_passages(spark, corpus), corpus, REPEATED_PASSAGES)


def test_job_matches_reference_sql_despite_shuffle_output_loss(
    spark, sample, many_partitions
):
    with losing_shuffle_output(spark, every_seconds=0.8):
        assert_matches_sql(
            jobs.repeated_passages(spark, sample), sample, REPEATED_PASSAGES
        )


def test_documents_are_shuffled_once(spark, sample, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    report_df = jobs.repeated_passages(spark, sample)
    report_df.collect()
    assert re.search(r"ReusedExchange \[.*text#", get_physical_plan(report_df))

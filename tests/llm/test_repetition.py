from collections import Counter
from random import Random

from reelmart.llm import jobs
from reelmart.llm.check_sql import BASIC_QUALITY_MEASURES
from reelmart.llm.repetition import RepetitionLimits, apply_quality_rules
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.tables import collect_tuples


def distinct_words(start, count):
    return " ".join(f"w{i}" for i in range(start, start + count))


def count_words_in_repeated_ngrams(words, length):
    ngrams = [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]
    ngram_counts = Counter(ngrams)
    return len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(length)
        }
    )


def test_repetition_metrics_match_brute_force(spark, small_batches):
    rng = Random(4)
    word_lists = [rng.choices("abc", k=rng.randrange(70)) for _ in range(60)] * 2
    result = apply_quality_rules(
        make_documents_df(spark, map(" ".join, word_lists)),
        RepetitionLimits(passage_words=6),
    )
    longest_repeats = [
        max(
            length
            for length in range(70)
            if not length or count_words_in_repeated_ngrams(words, length)
        )
        for words in word_lists
    ]
    assert collect_tuples(
        result.orderBy("doc_id").select(
            "n_repeat_words", "n_passage_words", "longest_repeat"
        )
    ) == [
        (
            count_words_in_repeated_ngrams(words, 3),
            count_words_in_repeated_ngrams(words, 6),
            length,
        )
        for words, length in zip(word_lists, longest_repeats)
    ]


def test_each_rule_passes_at_its_limit_and_fails_beyond_it(spark):
    def make_text_with_repeat(n_repeated, n_filler):
        return f"{distinct_words(0, n_repeated)} {distinct_words(5000, n_filler)} {distinct_words(0, n_repeated)}"

    failed_rule_by_text = {
        None: "too_short",
        distinct_words(0, 49): "too_short",
        distinct_words(0, 50): None,
        make_text_with_repeat(25, 49): "repeated_phrases",
        make_text_with_repeat(25, 50): "repeated_passages",
        make_text_with_repeat(15, 69): "repeated_passages",
        make_text_with_repeat(15, 70): None,
        make_text_with_repeat(200, 2000): None,
        make_text_with_repeat(201, 2000): "long_repeat",
    }
    result = apply_quality_rules(
        with_conflicting_columns(
            make_documents_df(spark, failed_rule_by_text), "kept", "n_words"
        )
    ).orderBy("doc_id")
    assert collect_tuples(result.select("failed_rule", "kept")) == [
        (rule, rule is None) for rule in failed_rule_by_text.values()
    ]


def test_long_run_of_one_word_counts_as_one_overlapping_repeat(spark):
    result = apply_quality_rules(make_documents_df(spark, ["again " * 400_000]))
    assert collect_tuples(
        result.select("n_repeat_words", "longest_repeat", "kept")
    ) == [(400_000, 399_999, False)]


def test_basic_measures_match_reference_sql(spark, tmp_path, sample):
    for corpus in (
        write_corpus(
            tmp_path,
            [*EDGE_CASE_TEXTS, *(generate_text(seed, 90, 6) for seed in range(20))],
        ),
        sample,
    ):
        assert_matches_sql(
            jobs.quality_rule_report(spark, corpus), corpus, BASIC_QUALITY_MEASURES
        )

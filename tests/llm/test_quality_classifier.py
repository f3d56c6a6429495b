import math
import zlib

import numpy as np
import pyarrow as pa
import pytest

from reelmart.llm import jobs
from reelmart.llm.corpus import sample_labelled_documents, read_labels
from reelmart.llm.quality_classifier import (
    FourierMap,
    fit_quality,
    fit_isotonic,
    score_quality,
)
from reelmart.llm.text_statistics import STATISTICS, compute_text_statistics
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.tables import to_multiset, make_df, collect_records, collect_tuples

# Every third text is deliberately corrupted to simulate a low-quality document.
TEXTS = [
    generate_text(seed, 40 + seed).replace(" ", " " if seed % 3 else "### ")
    for seed in range(120)
]
LABELS = [(7 * i, int(i % 3 > 0)) for i in range(len(TEXTS))]


def make_labels_df(spark, rows):
    return make_df(spark, "doc_id long, label int", rows)


def test_text_statistics_match_hand_computed_values():
    empty_stats, text_stats = compute_text_statistics(
        pa.array(["", "a a B!\na a B!\n|1"])
    )
    assert not empty_stats.any()
    assert dict(zip(STATISTICS, text_stats)) == pytest.approx(
        {
            "log_words": math.log(8),
            "log_word_length": math.log1p(10 / 7),
            "log_line_length": math.log1p(7 / 3),
            "distinct_word_share": 3 / 7,
            "top_word_share": 3 / 7,
            "doubled_word_share": 2 / 7,
            "repeated_triple_share": 1 / 7,
            "repeated_line_share": 1 / 3,
            "upper_case_share": 2 / 16,
            "digit_share": 1 / 16,
            "punctuation_share": 0,
            "exclamation_share": 2 / 16,
            "symbol_share": 0,
            "markup_share": 1 / 16,
        }
    )


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 3))
    scales = np.array([1.0, 2.0, 3.0])
    features = FourierMap.draw(scales, 20_000, seed=0)(points)[:, :-1]
    kernel = np.exp(-(((points[:, None] - points) / scales) ** 2).sum(axis=2) / 2)
    assert np.abs(features @ features.T - kernel).max() < 0.03


def test_isotonic_regression_pools_adjacent_violators():
    scores, rates = fit_isotonic(
        np.arange(5.0), np.array([0.1, 0.5, 0.6, 0.1, 0.9]), np.array([1, 1, 1, 2, 1])
    )
    assert (scores.tolist(), rates.tolist()) == (
        [0, 2.25, 4],
        pytest.approx([0.1, 0.325, 0.9]),
    )


def test_distributed_fit_solves_global_ridge_regression(spark, small_batches):
    model = fit_quality(
        make_documents_df(spark, TEXTS).repartition(5),
        make_labels_df(spark, LABELS),
        ridge=0.5,
    )
    design_matrix = model.features(compute_text_statistics(pa.array(TEXTS)))
    labels = np.array(LABELS)[:, 1]
    assert (
        np.abs(
            design_matrix.T @ (design_matrix @ model.weights - labels)
            + 0.5 * model.weights
        ).max()
        < 1e-8
    )
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(500, 200_000),
        generate_text(501, 90),
        generate_text(501, 90),
        generate_text(502, 90).replace(" ", "### "),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts), "score", "statistics"
    )
    scores = [
        row["score"]
        for row in collect_records(score_quality(docs, model).orderBy("doc_id"))
    ]
    assert all(0 <= score <= 1 for score in scores) and scores[0] == scores[1]
    assert scores[-3:] == [1, 1, 0]


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0.5), ([(0, None), (None, 0)], 0.5), ([(0, 1)], 1), ([(0, 0)], 0)],
)
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    docs = make_documents_df(spark, EDGE_CASE_TEXTS)
    assert set(
        collect_tuples(
            score_quality(
                docs, fit_quality(docs, make_labels_df(spark, labels))
            ).select("score")
        )
    ) == {(score,)}


def test_training_sample_respects_size_limit(spark):
    assert (
        sample_labelled_documents(
            make_documents_df(spark, TEXTS[:50]), make_labels_df(spark, LABELS * 2), 30
        ).count()
        == 30
    )


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    held_out = [zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id, _ in LABELS]
    labels = [
        (doc_id, label if is_held_out else 1, 0)
        for (doc_id, label), is_held_out in zip(LABELS, held_out)
    ]
    scores_df = jobs.quality_scores(
        spark, write_corpus(tmp_path, TEXTS, labels)
    ).orderBy("doc_id")
    assert collect_tuples(scores_df.select("held_out", "score")) == [
        (is_held_out, 1) for is_held_out in held_out
    ]


def test_held_out_documents_are_classified_accurately(spark, large_sample):
    predictions_df = jobs.quality_scores(spark, large_sample).filter("held_out")
    confusion_matrix = to_multiset(
        predictions_df.join(
            read_labels(spark, large_sample, "quality"), "doc_id"
        ).select("label", "predicted")
    )
    assert (
        confusion_matrix[0, 0]
        >= 0.93
        * (confusion_matrix[0, 0] + confusion_matrix[1, 0] + confusion_matrix[0, 1])
        > 0
    )

"""A quality classifier: kernel ridge regression on text statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, which makes the fit linear.
The normal equations are accumulated per partition, then summed and solved on the driver. Isotonic regression
maps the ridge scores to probabilities. It is fitted on leave-one-out scores, so no holdout set is needed.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.batches import Columns, annotate, map_batches
from reelmart.llm.corpus import sample_labelled_documents
from reelmart.llm.text_statistics import STATISTICS, compute_text_statistics
from reelmart.sources.scratch import materialize

MAX_TRAINING_ROWS = 100_000
MAX_AGGREGATION_TASKS = 32
CALIBRATION_STEP = 0.02
# Lower bound on the standard deviation, so that scaling a near-constant statistic does not amplify small differences.
MIN_SPREAD = 0.05


@dataclass(frozen=True)
class FourierMap:
    """Random Fourier features whose dot products approximate a Gaussian kernel, plus an intercept term."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, length_scales: np.ndarray, n_features: int, seed: int
    ) -> "FourierMap":
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.standard_normal((len(length_scales), n_features))
            / length_scales[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __len__(self) -> int:
        return len(self.phases) + 1

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        cosine_features = np.sqrt(2 / len(self.phases)) * np.cos(
            statistics @ self.frequencies + self.phases
        )
        return np.column_stack([cosine_features, np.ones(len(cosine_features))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge regression ``weights`` with a monotonic calibration curve from ``ridge_scores`` to ``probabilities``."""

    features: FourierMap
    weights: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    def predict(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(
            self.features(statistics) @ self.weights,
            self.ridge_scores,
            self.probabilities,
        )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of label 1 given only the text. Null and empty texts get the same score."""
    return annotate(
        docs,
        lambda texts: {"score": model.predict(compute_text_statistics(texts)).round(6)},
        "score double",
    )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    n_features: int = 256,
    bandwidth: float = 4.0,
    ridge: float = 0.1,
    max_training_rows: int = MAX_TRAINING_ROWS,
    seed: int = 0,
) -> QualityModel:
    """Train on at most ``max_training_rows`` rows of ``labels`` (``doc_id``, ``label``), ignoring null labels.

    ``bandwidth`` is the kernel bandwidth, in standard deviations of each statistic. If only one class is
    present, the model scores every text as that label. If there are no labels, it scores every text 0.5.
    """
    sample = sample_labelled_documents(docs, labels, max_training_rows)
    examples = materialize(
        annotate(sample, _compute_statistics, "statistics array<double>").drop("text")
    )
    stddevs = examples.agg(
        *(F.stddev_pop(F.col("statistics")[i]) for i in range(len(STATISTICS)))
    ).first()
    length_scales = bandwidth * np.array(
        [max(round(stddev or 0, 6), MIN_SPREAD) for stddev in stddevs]
    )
    features = FourierMap.draw(length_scales, n_features, seed)
    gram, moments = _compute_normal_equations(examples, features)
    # Invert by eigendecomposition, because OpenBLAS's threaded LU can deadlock in a process that has forked the JVM.
    gram_inverse = np.linalg.pinv(gram + ridge * np.eye(len(features)), hermitian=True)
    weights = gram_inverse @ moments
    return QualityModel(
        features, weights, *_fit_calibration(examples, features, weights, gram_inverse)
    )


def fit_isotonic(
    scores: np.ndarray, positive_rates: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators on bins in ascending score order. Return each pool's mean score and mean label."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([scores * counts, positive_rates * counts, counts]):
        while pools and pools[-1][1] * pool[2] > pool[1] * pools[-1][2]:
            pool = pool + pools.pop()
        pools.append(pool)
    score_sums, label_sums, pooled_counts = np.transpose(pools)
    return score_sums / pooled_counts, label_sums / pooled_counts


def _compute_statistics(texts: pa.Array) -> Columns:
    return {"statistics": compute_text_statistics(texts).tolist()}


def _build_design_matrix(
    batch: pa.RecordBatch, features: FourierMap
) -> tuple[np.ndarray, np.ndarray]:
    statistics = batch["statistics"].flatten().to_numpy().reshape(-1, len(STATISTICS))
    return features(statistics), batch["label"].to_numpy()


def _compute_normal_equations(
    examples: DataFrame, features: FourierMap
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``Z'Z`` and ``Z'y`` for the design matrix ``Z`` and labels ``y`` of all examples."""
    shape = len(features), len(features) + 1

    def aggregate_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        sums = np.zeros(shape)
        for design, labels in map(
            partial(_build_design_matrix, features=features), batches
        ):
            sums += design.T @ np.column_stack([design, labels])
        yield {"sums": [sums.tobytes()]}

    partition_sums = map_batches(
        examples.coalesce(MAX_AGGREGATION_TASKS), aggregate_partition, "sums binary"
    ).collect()
    total = sum(
        (np.frombuffer(row.sums).reshape(shape) for row in partition_sums),
        np.zeros(shape),
    )
    return total[:, :-1], total[:, -1]


def _fit_calibration(
    examples: DataFrame,
    features: FourierMap,
    weights: np.ndarray,
    gram_inverse: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic calibration curve to a histogram of the examples' leave-one-out scores."""

    def score_leave_one_out(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for design, labels in map(
            partial(_build_design_matrix, features=features), batches
        ):
            leverage = (design @ gram_inverse * design).sum(axis=1)
            scores = np.clip(
                (design @ weights - leverage * labels) / (1 - leverage), -1, 2
            )
            yield {"step": np.round(scores / CALIBRATION_STEP), "label": labels}

    binned_scores = map_batches(examples, score_leave_one_out, "step double, label int")
    histogram = sorted(
        binned_scores.groupBy("step").agg(F.avg("label"), F.count("*")).collect()
    ) or [(0, 0.5, 1)]
    bins, positive_rates, counts = np.transpose(histogram)
    return fit_isotonic(bins * CALIBRATION_STEP, positive_rates, counts)

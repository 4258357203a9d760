"""A quality classifier: kernel ridge regression on random Fourier features (Rahimi and Recht, 2007).

Training uses every labelled row. Each partition accumulates the normal equations per fold, and only those sums and a
score histogram are collected to the driver. Cross-validation selects the penalty, and isotonic regression on the
out-of-fold scores calibrates them to probabilities.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import list_array
from tickloom.llm.text_statistics import N_STATISTICS, compute_document_statistics
from tickloom.sources.storage import scratch_tables

_FOLDS = 5
_PENALTIES = 10.0 ** np.arange(-3, 2)
_SCORE_BINS = 200
# Minimum standard deviation, so scaling does not amplify statistics that are nearly constant in the labelled rows.
_MIN_SPREAD = 0.02


@dataclass(frozen=True)
class FourierFeatures:
    """A feature map whose inner products approximate a Gaussian kernel on standardised statistics, plus a bias term."""

    centre: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, mean: np.ndarray, stddev: np.ndarray, n_features: int, bandwidth: float
    ) -> "FourierFeatures":
        directions = np.random.default_rng(0).normal(size=(len(mean), n_features // 2))
        return cls(mean, directions / (stddev[:, None] * bandwidth))

    def __call__(self, statistics: pa.Array) -> np.ndarray:
        angles = (
            statistics.flatten().to_numpy().reshape(-1, len(self.centre)) - self.centre
        ) @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            angles.shape[1]
        )
        return np.hstack([features, np.ones((len(features), 1))])


@dataclass(frozen=True)
class QualityClassifier:
    """Ridge `weights` over `features`, with a calibration curve from ridge scores (`knots`) to `probabilities`."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: Column | str) -> Column:
        """Return the probability of good quality for a column produced by `compute_document_statistics`."""

        def score_batch(values: pa.Array) -> pa.Array:
            return pa.array(
                np.interp(
                    self.features(values) @ self.weights, self.knots, self.probabilities
                )
            )

        return F.arrow_udf(score_batch, "double")(statistics)


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add or replace `statistics`, the classifier's only input, computed from each document's full `text`."""
    return docs.withColumn("statistics", compute_document_statistics("text"))


def with_quality_scores(
    docs_with_stats: DataFrame, classifier: QualityClassifier
) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 if the score is at least 0.5) to the output of `with_statistics`.

    Scores depend only on the text, so duplicates get the same score and ids may be null. Null text is scored as an
    empty string. Empty input gives empty output. Existing columns are preserved unless an output column replaces them.
    """
    scored = docs_with_stats.withColumn("score", classifier.score("statistics"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def fit_quality_classifier(
    docs_with_stats: DataFrame,
    labels: DataFrame,
    n_features: int = 256,
    bandwidth: float = 4.0,
) -> QualityClassifier:
    """Fit on the rows of `with_statistics` labelled 1 (good) or 0 in `labels` (`doc_id`, `quality`).

    Other labels, including null, are ignored. Rows are not deduplicated. Without labels, every score is 0.5.
    """
    valid_labels = labels.filter(F.col("quality").isin(0, 1)).select(
        "doc_id", F.col("quality").cast("double").alias("label")
    )
    examples = docs_with_stats.select("doc_id", "statistics").join(
        valid_labels, "doc_id"
    )
    # Assign duplicate texts to the same fold to prevent leakage during cross-validation.
    examples = examples.select(
        "statistics", "label", F.pmod(F.hash("statistics"), F.lit(_FOLDS)).alias("fold")
    )
    with scratch_tables(docs_with_stats.sparkSession) as checkpoint:
        examples = checkpoint(examples)
        features = FourierFeatures.draw(
            *_compute_centre_and_spread(examples), n_features, bandwidth
        )
        weights, fold_weights = _solve_ridge_cv(
            _compute_gram_matrices(examples, features)
        )
        histogram = _score_histogram(examples, features, fold_weights)
    return QualityClassifier(features, weights, *isotonic_curve(histogram))


def isotonic_curve(
    bins: list[tuple[float, float, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit isotonic regression (pool adjacent violators) to (score sum, label sum, count) bins in ascending score order.

    Returns each pool's mean score and mean label.
    """
    pools: list[np.ndarray] = []
    for pool in np.array(bins or [(0.0, 0.5, 1)], float):
        while pools and pools[-1][1] * pool[2] > pool[1] * pools[-1][2]:
            pool = pool + pools.pop()
        pools.append(pool)
    score_sums, label_sums, counts = np.transpose(pools)
    return score_sums / counts, label_sums / counts


def _compute_centre_and_spread(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    stat_columns = [F.col("statistics")[i] for i in range(N_STATISTICS)]
    moments = examples.agg(
        F.array(*map(F.avg, stat_columns)), F.array(*map(F.stddev_pop, stat_columns))
    ).first()
    mean, stddev = np.nan_to_num(np.array(moments, float))
    return mean, np.maximum(stddev, _MIN_SPREAD)


def _compute_gram_matrices(
    examples: DataFrame, features: FourierFeatures
) -> np.ndarray:
    """Compute each fold's Gram matrix of the features, with the label appended as the last column."""
    size = 2 * features.frequencies.shape[1] + 2

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        grams = np.zeros((_FOLDS, size, size))
        for batch in batches:
            rows = np.column_stack([features(batch["statistics"]), batch["label"]])
            for fold, gram in enumerate(grams):
                fold_rows = rows[batch["fold"].to_numpy() == fold]
                gram += fold_rows.T @ fold_rows
        if grams.any():
            yield pa.record_batch(
                {
                    "line": np.arange(_FOLDS * size),
                    "sums": list_array(grams.reshape(-1, size)),
                }
            )

    partial_sums = examples.mapInArrow(
        aggregate_partition, "line long, sums array<double>"
    )
    total = np.zeros((_FOLDS * size, size))
    for row_index, sums in (
        partial_sums.groupBy("line")
        .agg(Summarizer.sum(array_to_vector("sums")))
        .collect()
    ):
        total[row_index] = sums.toArray()
    return total.reshape(_FOLDS, size, size)


def _solve_ridge_cv(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Select the penalty by cross-validation; return the weights fitted on all folds and with each fold held out."""
    total = grams.sum(axis=0)

    def solve_ridge(gram: np.ndarray, penalty: float) -> np.ndarray:
        return np.linalg.solve(
            gram[:-1, :-1] + penalty * np.eye(len(gram) - 1), gram[:-1, -1]
        )

    def squared_error(gram: np.ndarray, weights: np.ndarray) -> float:
        residual = np.append(weights, -1)
        return residual @ gram @ residual

    weights_by_penalty = {
        penalty: [solve_ridge(total - gram, penalty) for gram in grams]
        for penalty in _PENALTIES
    }
    best_penalty = min(
        _PENALTIES,
        key=lambda penalty: sum(map(squared_error, grams, weights_by_penalty[penalty])),
    )
    return solve_ridge(total, best_penalty), np.array(weights_by_penalty[best_penalty])


def _score_histogram(
    examples: DataFrame, features: FourierFeatures, fold_weights: np.ndarray
) -> list[tuple]:
    def score_out_of_fold(statistics: pa.Array, fold: pa.Array) -> pa.Array:
        return pa.array(
            np.einsum("ij,ij->i", features(statistics), fold_weights[fold.to_numpy()])
        )

    scored = examples.select(
        "label",
        F.arrow_udf(score_out_of_fold, "double")("statistics", "fold").alias("score"),
    )
    clipped_score = F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0))
    bins = scored.groupBy(F.floor(clipped_score * _SCORE_BINS)).agg(
        F.sum("score"), F.sum("label"), F.count("*")
    )
    return [tuple(sums) for _, *sums in sorted(bins.collect())]

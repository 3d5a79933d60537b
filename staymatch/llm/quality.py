"""Document quality classifier: Gaussian kernel ridge regression on text statistics, with probability calibration.

Random Fourier features approximate the kernel (Rahimi and Recht, 2007), so training needs only a small Gram matrix
per fold from each partition. Training uses every labelled document, and scores depend only on text statistics.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from staymatch.cluster import task_count
from staymatch.functions.sql import aggregate
from staymatch.kernels.arrays import to_lists, to_matrix
from staymatch.llm.corpus import stored
from staymatch.llm.kernels.statistics import STATISTICS, text_statistics
from staymatch.llm.kernels.text import text_blocks

_EXAMPLES_PER_TASK = 500_000
# Calibration clips ridge scores to _SCORE_RANGE, then counts labels in bins of width 1 / _STEPS.
_STEPS, _SCORE_RANGE = 500, (-1.0, 2.0)


@dataclass(frozen=True)
class QualityOptions:
    """Hyperparameters for the quality classifier.

    ``bandwidth`` is the kernel width in standard deviations of the statistics, and ``ridge`` is the L2 penalty.
    Calibration uses out-of-fold scores from ``folds`` folds to avoid the optimistic bias of in-sample scores.
    A document is accepted if its calibrated score is at least ``threshold``.
    """

    features: int = 256
    bandwidth: float = 4.0
    ridge: float = 0.1
    folds: int = 4
    threshold: float = 0.3
    seed: int = 0

    def __post_init__(self):
        if (
            self.features < 1
            or self.folds < 2
            or min(self.bandwidth, self.ridge) <= 0
            or not 0 <= self.threshold <= 1
        ):
            raise ValueError(f"Not usable options: {self}")


@dataclass(frozen=True)
class FourierFeatures:
    """A feature map whose dot products approximate a Gaussian kernel, plus a constant intercept feature."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(cls, scales: np.ndarray, options: QualityOptions) -> "FourierFeatures":
        rng = np.random.default_rng(options.seed)
        frequencies = rng.normal(size=(len(scales), options.features)) / (
            options.bandwidth * scales[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, options.features))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        cosine_features = np.cos(statistics @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )
        return np.column_stack([cosine_features, np.ones(len(cosine_features))])


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. ``knots`` and ``probabilities`` define the calibration curve for the ridge score."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray
    threshold: float

    def score(self, statistics: Column) -> Column:
        """Return the probability of label 1, given the output of ``statistics_column``."""

        @arrow_udf("double")
        def quality_score(column: pa.Array) -> pa.Array:
            raw_scores = self.features(to_matrix(column)) @ self.weights
            return pa.array(np.interp(raw_scores, self.knots, self.probabilities))

        return quality_score(statistics)

    def predictions(self, doc_stats: DataFrame) -> DataFrame:
        """Score each row returned by ``compute_document_statistics``.

        Returns ``doc_id``, ``score`` and ``predicted``, which is 1 for scores at or above the threshold.
        """
        scored = doc_stats.select(
            "doc_id", self.score(col("statistics")).alias("score")
        )
        return scored.withColumn(
            "predicted", (col("score") >= self.threshold).cast("int")
        )

    def accepted(self, docs: DataFrame) -> DataFrame:
        """Filter ``docs`` to rows whose text scores at least the threshold. Keeps all columns and does not shuffle."""
        return docs.where(self.score(statistics_column(col("text"))) >= self.threshold)


def statistics_column(text: Column) -> Column:
    """Compute ``STATISTICS`` over the full text as an array column. Null text is treated as empty."""

    @arrow_udf("array<float>")
    def statistics(column: pa.Array) -> pa.Array:
        return to_lists(
            np.concatenate([text_statistics(texts) for texts in text_blocks([column])])
        )

    return statistics(text)


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Materialize ``(doc_id, statistics)`` for every row, so that training and scoring scan the text only once."""
    return stored(
        docs.select("doc_id", statistics_column(col("text")).alias("statistics"))
    )


def fit_quality_model(
    doc_stats: DataFrame, labels: DataFrame, options: QualityOptions = QualityOptions()
) -> QualityModel:
    """Fit a classifier on the output of ``compute_document_statistics`` joined to ``labels``.

    ``labels`` has columns ``(doc_id, quality)``, where quality is 0 or 1. Labels with any other value (including
    null) or with a null or unknown ID are ignored. Multiple labels for one ID are averaged, and each duplicate
    document counts as a separate example. With no labels every score is 0.5; with a single class every score
    equals that class's label.
    """
    targets = aggregate(
        labels.where("double(quality) IN (0, 1)"),
        ["doc_id"],
        {"target": "avg(double(quality))"},
    )
    fold_expr = f"pmod(hash(doc_id), {options.folds}) AS fold"
    examples = stored(
        doc_stats.join(targets, "doc_id").selectExpr("statistics", "target", fold_expr)
    )

    stddev_exprs = (
        f"stddev_pop(statistics[{index}])" for index in range(len(STATISTICS))
    )
    n_examples, *scales = examples.selectExpr("count(*)", *stddev_exprs).first()
    # Enforce a minimum scale so that a statistic with low training variance cannot dominate on unseen data.
    features = FourierFeatures.draw(
        np.array([max(scale or 0, 0.05) for scale in scales]), options
    )

    n_partitions = task_count(examples.sparkSession, n_examples, _EXAMPLES_PER_TASK)
    gram_matrices = _normal_equations(
        examples.repartition(n_partitions), features, options
    )
    out_of_fold_weights = np.array(
        [
            _solve_ridge(gram_matrices.sum(0) - held_out, options.ridge)
            for held_out in gram_matrices
        ]
    )
    knots, probabilities = _fit_calibration(examples, features, out_of_fold_weights)
    return QualityModel(
        features,
        _solve_ridge(gram_matrices.sum(0), options.ridge),
        knots,
        probabilities,
        options.threshold,
    )


def isotonic_regression(totals: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Fit a non-decreasing sequence to the weighted means ``totals / weights`` by pooling adjacent violators (PAVA)."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([totals, weights, np.ones(len(totals))]):
        while pools and pools[-1][0] * pool[1] >= pool[0] * pools[-1][1]:
            pool = pool + pools.pop()
        pools.append(pool)
    total, weight, size = np.array(pools).T
    return np.repeat(total / weight, size.astype(int))


def _normal_equations(
    examples: DataFrame, features: FourierFeatures, options: QualityOptions
) -> np.ndarray:
    """Compute the Gram matrix of the features for each fold, with the target as the last row and column."""
    shape = (options.folds, options.features + 2, options.features + 2)
    partial_sums = examples.mapInArrow(
        partial(_products, features=features, shape=shape), "cell bigint, sum double"
    )
    totals = aggregate(partial_sums, ["cell"], {"sum": "sum(sum)"}).toArrow()
    upper = np.zeros(shape)
    upper.flat[totals["cell"].to_numpy()] = totals["sum"].to_numpy()
    return upper + np.triu(upper, 1).mT


def _products(
    batches: Iterator[pa.RecordBatch], features: FourierFeatures, shape: tuple
) -> Iterator[pa.RecordBatch]:
    gram_matrices = np.zeros(shape)
    for batch in batches:
        rows = np.column_stack(
            [features(to_matrix(batch["statistics"])), batch["target"].to_numpy()]
        )
        for fold, gram_matrix in enumerate(gram_matrices):
            fold_rows = rows[batch["fold"].to_numpy() == fold]
            gram_matrix += fold_rows.T @ fold_rows
    cells = np.flatnonzero(np.triu(gram_matrices))
    yield pa.record_batch({"cell": cells, "sum": gram_matrices.flat[cells]})


def _solve_ridge(gram_matrix: np.ndarray, ridge: float) -> np.ndarray:
    return np.linalg.solve(
        gram_matrix[:-1, :-1] + ridge * np.eye(len(gram_matrix) - 1),
        gram_matrix[:-1, -1],
    )


def _fit_calibration(
    examples: DataFrame, features: FourierFeatures, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic calibration curve on out-of-fold scores, where ``weights[k]`` was trained without fold ``k``."""

    @arrow_udf("bigint")
    def compute_score_bin(statistics: pa.Array, folds: pa.Array) -> pa.Array:
        raw_scores = np.vecdot(
            features(to_matrix(statistics)), weights[folds.to_numpy()]
        )
        return pa.array(
            np.rint(raw_scores.clip(*_SCORE_RANGE) * _STEPS).astype(np.int64)
        )

    binned = examples.select(
        compute_score_bin("statistics", "fold").alias("step"), "target"
    )
    histogram = (
        aggregate(binned, ["step"], {"total": "sum(target)", "weight": "count(*)"})
        .toArrow()
        .sort_by("step")
    )
    bins, totals, counts = (column.to_numpy() for column in histogram.columns)
    return (
        (bins / _STEPS, isotonic_regression(totals, counts))
        if len(bins)
        else (np.zeros(1), np.full(1, 0.5))
    )

import math

import numpy as np
import pytest

from staymatch.functions.vectors import unit_length
from staymatch.operators import metrics
from staymatch.schema import SAMPLING_PROBABILITY

VECTOR_SCHEMA = "query_vector array<double>, item_vector array<double>"
PAIR_SCHEMA = (
    f"batch_id long, item string, {VECTOR_SCHEMA}, {SAMPLING_PROBABILITY} double"
)


@pytest.mark.parametrize(
    "truths, retrieved, pooled, own", [("ab", "ba", 1.0, 0.0), ("aa", "aa", 0.5, 1.0)]
)
def test_pooled_recall_differs_from_accuracy(spark, truths, retrieved, pooled, own):
    rows = [(0, truth, [item]) for truth, item in zip(truths, retrieved)]
    retrieved_df = spark.createDataFrame(
        rows, "batch_id long, truth string, ids array<string>"
    )
    assert metrics.batch_recall_by_k(retrieved_df, "truth", [1]).collect() == [
        (1, 1, pooled)
    ]
    assert (
        metrics.accuracy_by_k(metrics.with_truth_rank(retrieved_df, "truth"), [1])
        .first()
        .accuracy
        == own
    )


def test_metrics_without_queries_are_null(spark):
    empty_df = spark.createDataFrame([], "batch_id long, truth long, ids array<long>")
    assert metrics.batch_recall_by_k(empty_df, "truth", [10]).collect() == [
        (10, 0, None)
    ]
    assert metrics.list_recall_by_k(empty_df, "ids", [10]).collect() == [(10, 0, None)]
    assert metrics.accuracy_by_k(
        metrics.with_truth_rank(empty_df, "truth"), [10]
    ).collect() == [(10, 0, 0, None)]


def test_unit_length_adds_epsilon_after_normalizing(spark):
    vectors = ["array(3F, 4F)", "array(0F, 0F)"]
    normalized_df = spark.range(1).selectExpr(
        *map(unit_length, vectors),
        unit_length("array(3F, 9F, 4F)", "array(true, false, true)"),
    )
    np.testing.assert_allclose(
        list(normalized_df.first()),
        [[0.6000001, 0.8000001], [1e-7, 1e-7], [0.6000001, 0.8000001]],
        rtol=1e-12,
    )

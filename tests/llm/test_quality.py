import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from staymatch.llm import jobs
from staymatch.llm.kernels.statistics import STATISTICS, text_statistics
from staymatch.llm.kernels.text import Ragged
from staymatch.llm.quality import (
    FourierFeatures,
    QualityOptions,
    fit_quality_model,
    isotonic_regression,
    compute_document_statistics,
)
from tests.llm.samples import (
    collect_by_id,
    make_documents_df,
    collect_sorted,
    generate_text,
    make_edge_case_id_rows,
)


def make_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, quality int")


def generate_mixed_quality_texts(num_texts):
    """Generate synthetic texts, where every fourth text is a single repeated word."""
    rng = random.Random(0)
    return [
        (
            generate_text(rng, rng.randint(20, 90))
            if n % 4
            else f"{generate_text(rng, 1)}!! " * 40
        )
        for n in range(num_texts)
    ]


def test_text_statistics_match_hand_computed_values():
    null_stats, actual = text_statistics(
        Ragged.of_texts(pa.array([None, "Go go #1!\nGo go #1!\n"]))
    )
    expected = {
        "upper_case": 0.1,
        "digit": 0.1,
        "white_space": 0.3,
        "exclamation": 0.1,
        "symbol": 0.1,
        "short_word": 1,
    }
    expected |= {
        "stutter": 2 / 6,
        "repeated_word": 4 / 6,
        "repeated_trigram": 1 / 4,
        "repeated_line": 1 / 2,
    }
    shares = [expected.get(name.removesuffix("_share"), 0) for name in STATISTICS[:-3]]
    assert not null_stats.any() and actual == pytest.approx(
        [*np.sqrt(shares), *np.log1p([6, 14 / 6, 3])]
    )


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3)) * [1, 10, 100]
    features = FourierFeatures.draw(
        np.array([1, 10, 100]), QualityOptions(features=20_000, bandwidth=2)
    )(points)
    squared_distances = (((points[:, None] - points) / [1, 10, 100]) ** 2).sum(2)
    np.testing.assert_allclose(
        features @ features.T - 1, np.exp(-squared_distances / 8), atol=0.04
    )


def test_isotonic_regression_matches_max_min_formula():
    rng = np.random.default_rng(1)
    weights = rng.integers(1, 9, 25)
    totals = rng.binomial(weights, np.linspace(0.2, 0.8, 25))

    def weighted_mean(start, end):
        return totals[start:end].sum() / weights[start:end].sum()

    expected = [
        max(
            min(weighted_mean(start, end) for end in range(i + 1, 26))
            for start in range(i + 1)
        )
        for i in range(25)
    ]
    np.testing.assert_allclose(isotonic_regression(totals, weights), expected)


def test_distributed_fit_matches_ridge_solution_and_filters_low_quality_docs(spark):
    texts = generate_mixed_quality_texts(240)
    docs = make_documents_df(spark, texts, partitions=7)
    targets = [int(doc_id % 4 > 0) for doc_id in range(160)]
    model = fit_quality_model(
        compute_document_statistics(docs), make_labels_df(spark, enumerate(targets))
    )

    design_matrix = model.features(
        text_statistics(Ragged.of_texts(pa.array(texts[:160])))
    )
    expected = np.linalg.solve(
        design_matrix.T @ design_matrix + 0.1 * np.eye(257), design_matrix.T @ targets
    )
    np.testing.assert_allclose(model.weights, expected, atol=1e-9)
    accepted_docs = model.accepted(docs)
    assert accepted_docs.columns == docs.columns and set(
        collect_by_id(accepted_docs.select("doc_id"))
    ) == {n for n in range(240) if n % 4}


def test_scores_all_rows_with_edge_case_documents_and_labels(spark):
    rows = [
        *make_edge_case_id_rows("some words", "more"),
        (4, None),
        (5, ""),
        (6, "word " * 1_000_000),
    ]
    doc_stats = compute_document_statistics(
        make_documents_df(
            spark, [*rows, *enumerate(generate_mixed_quality_texts(20), 8)]
        )
    )
    labels = [
        (1, 1),
        (1, 0),
        (2, 1),
        (2, 1),
        (None, 0),
        (4, 0),
        (6, None),
        (99, 1),
        (8, 0),
        (9, 1),
        (10, 1),
    ]
    predictions = (
        fit_quality_model(doc_stats, make_labels_df(spark, labels))
        .predictions(doc_stats)
        .collect()
    )
    assert len(predictions) == 29 and all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in predictions
    )
    assert (
        len({round(row.score, 9) for row in predictions if row.doc_id in (4, 5)}) == 1
    )


@pytest.mark.parametrize(
    "labels, score",
    [
        ([], 0.5),
        ([(0, 1)], 1.0),
        ([(0, 0), (1, 0)], 0.0),
        ([(0, 1), (1, 7), (2, -1)], 1.0),
    ],
)
def test_predicts_constant_score_with_no_labels_or_single_valid_class(
    spark, labels, score
):
    doc_stats = compute_document_statistics(
        make_documents_df(spark, ["a", "b c", None])
    )
    predictions = fit_quality_model(
        doc_stats, make_labels_df(spark, labels)
    ).predictions(doc_stats)
    assert collect_sorted(predictions.select("score")) == [(score,)] * 3


@pytest.mark.parametrize(
    "option",
    [{"folds": 1}, {"features": 0}, {"bandwidth": 0}, {"ridge": 0}, {"threshold": 30}],
)
def test_rejects_invalid_options(option):
    with pytest.raises(ValueError, match="Not usable"):
        QualityOptions(**option)


def test_handles_empty_input(spark):
    doc_stats = compute_document_statistics(make_documents_df(spark, []))
    assert (
        fit_quality_model(doc_stats, make_labels_df(spark, [(0, 1)]))
        .predictions(doc_stats)
        .isEmpty()
    )


def test_job_is_accurate_on_holdout_without_label_leakage(spark, data_dir, tmp_path):
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pandas()
    predictions = (
        jobs.quality_scores(spark, data_dir).toPandas().set_index("doc_id").sort_index()
    )
    assert list(predictions.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in predictions.index
    ]
    eval_df = labels.join(predictions, "doc_id")
    assert (eval_df.predicted == eval_df.quality)[eval_df.held_out].mean() >= 0.95

    flipped_labels = labels.assign(
        quality=labels.quality.where(~eval_df.held_out, 1 - labels.quality)
    )
    flipped_labels.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    rerun_predictions = (
        jobs.quality_scores(spark, str(tmp_path))
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )
    np.testing.assert_allclose(rerun_predictions.score, predictions.score, atol=1e-6)

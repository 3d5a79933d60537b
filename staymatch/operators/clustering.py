"""K-means over a ``vector`` column, with distributed initialisation and Lloyd iterations.

MLlib's k-means is not used because it fails when there are fewer vectors than clusters, and because its initial
centres depend on how the input is partitioned.
"""

import logging
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from staymatch.functions.sql import aggregate
from staymatch.kernels.arrays import split_into_chunks, to_lists, to_matrix
from staymatch.kernels.slabs import sum_by_row

logger = logging.getLogger(__name__)

MAX_ITERATIONS = 25

_INIT_STEPS = 2
_OVERSAMPLING_FACTOR = 6
# Clustering has converged when an iteration reassigns at most this fraction of the vectors.
_CONVERGENCE_THRESHOLD = 0.03


def fit_centres(
    rows: DataFrame, num_clusters: int, seed: int = 0, most_passes: int = MAX_ITERATIONS
) -> np.ndarray:
    """Fit up to ``num_clusters`` centres to the vectors in ``rows``, which must be finite and are read several times.

    Centres are ordered so that those with nearby indices are close together. Logs a warning if Lloyd's
    algorithm has not converged after ``most_passes`` iterations.
    """
    vectors = rows.select("vector")
    centres = _init_centres(vectors, num_clusters, seed)
    previous_centres = None
    if len(centres) <= 1:
        return centres
    for _ in range(most_passes):
        totals = _lloyd_iteration(vectors, centres, previous_centres)
        sums = totals[:, :-2]
        counts = totals[:, -2:-1]
        reassigned = totals[:, -1]
        previous_centres = centres
        centres = np.where(counts > 0, sums / np.maximum(counts, 1), centres)
        if reassigned.sum() <= _CONVERGENCE_THRESHOLD * counts.sum():
            break
    else:
        logger.warning("The clusters had not settled after %d passes", most_passes)
    return _order_by_proximity(centres)


def with_nearest_centre(
    rows: DataFrame, centres: np.ndarray, output_col: str
) -> DataFrame:
    """Add the index of each vector's nearest centre."""

    def nearest_centre(vectors: pa.Array) -> pa.Array:
        return pa.array(
            _find_nearest_centres(to_matrix(vectors, np.float64), centres), pa.int32()
        )

    return rows.withColumn(output_col, arrow_udf(nearest_centre, "int")("vector"))


def _find_nearest_centres(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    half_squared_norms = (centres * centres).sum(axis=1) / 2
    return np.concatenate(
        [
            (chunk @ centres.T - half_squared_norms).argmax(axis=1)
            for chunk in split_into_chunks(vectors, len(centres))
        ]
    )


def _order_by_proximity(centres: np.ndarray) -> np.ndarray:
    """Order the centres by recursive bisection along their principal axis."""
    if len(centres) <= 2:
        return centres
    axis = np.linalg.svd(centres - centres.mean(axis=0), full_matrices=False).Vh[0]
    projections = centres @ axis * np.sign(axis[np.abs(axis).argmax()])
    return np.concatenate(
        [
            *map(
                _order_by_proximity,
                np.array_split(centres[np.argsort(projections, kind="stable")], 2),
            )
        ]
    )


def _init_centres(vectors: DataFrame, num_clusters: int, seed: int) -> np.ndarray:
    """Initialise centres with greedy k-means++ in a few full passes (Bahmani et al., "Scalable K-Means++", 2012)."""
    centres = []
    for remaining_steps in range(_INIT_STEPS, 0, -1):
        num_new_centres = math.ceil((num_clusters - len(centres)) / remaining_steps)
        sample = _sample_by_distance(
            vectors,
            np.array(centres),
            _OVERSAMPLING_FACTOR * num_new_centres,
            f"{seed}L, {remaining_steps}",
        )
        if not sample.num_rows:
            break
        points = to_matrix(sample["vector"], np.float64)
        sampling_weights = sample["chance"].to_numpy()
        squared_norms = (points * points).sum(axis=1)
        distances = sampling_weights if centres else np.inf
        # Weight each sampled vector by the inverse of its inclusion probability.
        importance_weights = -1 / np.expm1(
            -sampling_weights * sample["time"][-1].as_py()
        )
        for candidates in np.array_split(
            np.arange(len(points)), min(num_new_centres, len(points))
        ):
            candidate_distances = np.clip(
                squared_norms[candidates, None]
                + squared_norms
                - 2 * points[candidates] @ points.T,
                0,
                distances,
            )
            best = (candidate_distances @ importance_weights).argmin()
            centres.append(points[candidates[best]])
            distances = candidate_distances[best]
    return np.array(centres)


def _sample_by_distance(
    vectors: DataFrame, centres: np.ndarray, sample_size: int, salt: str
) -> pa.Table:
    """Sample up to ``sample_size`` distinct vectors, weighted by squared distance to the nearest centre.

    Each vector's hash determines an exponentially distributed sort key (``time``) whose rate is the vector's
    weight (``chance``). The smallest keys are selected, so the sample does not depend on partitioning.
    """

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = to_matrix(batch["vector"], np.float64)
            weights = np.ones(len(batch))
            if len(centres):
                weights = (
                    (points - centres[_find_nearest_centres(points, centres)]) ** 2
                ).sum(axis=1)
            eligible = np.flatnonzero(weights)
            sort_keys, indices = np.unique(
                -np.log(batch["uniform"].to_numpy()[eligible]) / weights[eligible], True
            )
            selected = eligible[indices[:sample_size]]
            yield pa.record_batch(
                {
                    "time": sort_keys[:sample_size],
                    "chance": weights[selected],
                    "vector": to_lists(points[selected]),
                }
            )

    uniform_expr = f"(shiftrightunsigned(xxhash64({salt}, vector), 11) + 1) / pow(2, 53) AS uniform"
    schema = "time double, chance double, vector array<double>"
    sampled_df = vectors.selectExpr("*", uniform_expr).mapInArrow(
        sample_partition, schema
    )
    return sampled_df.distinct().orderBy("time").limit(sample_size).toArrow()


def _lloyd_iteration(
    vectors: DataFrame, centres: np.ndarray, previous_centres: np.ndarray | None
) -> np.ndarray:
    """Return each cluster's vector sum, size, and number of vectors reassigned to it since ``previous_centres``."""
    shape = len(centres), centres.shape[1] + 2

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape)
        for batch in batches:
            points = to_matrix(batch["vector"], np.float64)
            assignments = _find_nearest_centres(points, centres)
            reassigned = assignments != (
                -1
                if previous_centres is None
                else _find_nearest_centres(points, previous_centres)
            )
            cluster_ids, sums = sum_by_row(
                assignments, np.column_stack([points, np.ones(len(points)), reassigned])
            )
            totals[cluster_ids] += sums
        yield pa.record_batch({"totals": to_lists(totals.reshape(1, -1))})

    partial_totals = vectors.mapInArrow(
        aggregate_partition, "totals array<double>"
    ).selectExpr("posexplode(totals) AS (cell, part)")
    global_totals = (
        aggregate(partial_totals, ["cell"], {"total": "sum(part)"})
        .toArrow()
        .sort_by("cell")
    )
    return global_totals["total"].to_numpy().reshape(shape)

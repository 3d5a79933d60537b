"""Top-k inner product search for a block of queries, over a single item block or a stream of item blocks."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from staymatch.kernels.arrays import (
    to_contiguous_array,
    distinct_rows,
    position_in_group,
    dictionary_encode,
    to_matrix,
)

_QUERY_ROWS = 2048
_TILE_ITEMS = 8192
_TILE_SCORES = 1 << 19
_STRIP_ITEMS = 64
_SCORES_PER_MAXIMUM = 32
_MIN_MAXIMA = 256
_PENDING_PAIRS = 1 << 19
_RESCORE_BATCH_SIZE = 512
# Up to this fraction of candidates, checking the maxima of score buckets is cheaper than comparing every score.
_SPARSE_FRACTION = 0.002
# Maximum fraction of a block's variance left unexplained by its principal axes.
_RESIDUAL_FRACTION = 0.02
# Scoring more than this fraction of a tile pair by pair costs more than a full matrix multiplication.
_HOPEFUL_SHARE = 0.01
# Exceeds the double-precision rounding error of a squared norm of at most 1.
_SQUARED_NORM_EPSILON = 1e-12

# Approximate scores come from vectors with norm at most 1, so their magnitude is strictly below this value.
_APPROX_SCORE_RANGE = 2.0
# A candidate pair is packed into one integer that sorts by query row, descending approximate score, then item position.
_LEVEL_BITS, _POSITION_BITS = 22, 29
_QUANTIZATION_STEP = 2 * _APPROX_SCORE_RANGE / (1 << _LEVEL_BITS)

BLOCK_ARRAYS = {
    "vectors": np.float64,
    "group_starts": np.int64,
    "positions": np.int64,
    "rough": np.float32,
    "axes": np.float64,
    "outlines": np.float32,
}


class ItemBlock(NamedTuple):
    """A block of items indexed for search. ``ids`` and ``vectors`` are sorted by id, so position breaks ties."""

    ids: pa.Array
    vectors: np.ndarray
    groups: pa.Array
    group_starts: np.ndarray
    positions: np.ndarray
    rough: np.ndarray
    scale: float
    axes: np.ndarray
    outlines: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, k: int) -> "ItemBlock":
        """Build a block from a non-empty table with ``id``, ``vector`` and ``group`` columns.

        ``rough`` holds the vectors ordered by group, in single precision and divided by the maximum norm, ``scale``;
        ``positions`` maps its rows back to ``vectors``. Only the first ``k`` identical vectors per group are included,
        since the rest lose every tie. ``outlines`` holds projections of the same rows, if a few ``axes`` fit them well.
        """
        items = items.sort_by("id")
        vectors = to_matrix(items["vector"], np.float64)
        group_codes, groups = dictionary_encode(items["group"])
        dedup_keys = group_codes.astype(np.int64) * len(vectors) + _duplicate_codes(
            vectors, k
        )
        key_order = np.argsort(dedup_keys, kind="stable")
        candidates = np.sort(key_order[position_in_group(dedup_keys[key_order]) < k])
        positions = candidates[np.argsort(group_codes[candidates], kind="stable")]
        starts = np.searchsorted(group_codes[positions], np.arange(len(groups) + 1))
        scale = _row_norms(vectors).max() or 1.0
        approx_vectors = np.divide(
            vectors, scale, out=np.empty(vectors.shape, np.float32)
        )[positions]
        axes = _principal_axes(approx_vectors)
        projections = _project_with_residual(approx_vectors, axes)
        return cls(
            to_contiguous_array(items["id"]),
            vectors,
            groups,
            starts,
            positions,
            approx_vectors,
            scale,
            axes,
            projections,
        )

    def to_row(self) -> pa.RecordBatch:
        """Serialize the block to one row with ``ids``, ``groups``, ``scale`` and the ``BLOCK_ARRAYS`` as bytes."""
        list_columns = {"ids": self.ids, "groups": self.groups.cast(pa.int64())}
        return pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(values)], values)
                for name, values in list_columns.items()
            }
            | {"scale": [self.scale]}
            | {
                name: [np.asarray(getattr(self, name), dtype).tobytes()]
                for name, dtype in BLOCK_ARRAYS.items()
            }
        )

    @classmethod
    def from_row(cls, row: pa.RecordBatch) -> "ItemBlock":
        """Return a zero-copy view of a block serialized by ``to_row``."""
        ids = row["ids"].flatten()
        groups = row["groups"].flatten()
        arrays = {
            name: np.frombuffer(row[name][0].as_buffer(), dtype)
            for name, dtype in BLOCK_ARRAYS.items()
        }
        num_candidates = len(arrays["positions"])
        width = len(arrays["vectors"]) // len(ids)
        for name, num_rows in {
            "vectors": len(ids),
            "rough": num_candidates,
            "axes": width,
            "outlines": num_candidates,
        }.items():
            arrays[name] = arrays[name].reshape(num_rows, -1)
        return cls(ids=ids, groups=groups, scale=row["scale"][0].as_py(), **arrays)


def find_top_k(
    block: ItemBlock, vectors: pa.Array, groups: pa.Array, k: int
) -> pa.StructArray:
    """Return the ``ids`` and ``scores`` of each query's top ``k`` items within the groups listed for that query."""
    queries = to_matrix(vectors, np.float64)
    groups = to_contiguous_array(groups)
    counts = [np.empty(0, np.int64)]
    positions = [np.empty(0, np.int64)]
    scores = [np.empty(0)]
    for start in range(0, len(queries), _QUERY_ROWS):
        chunk = slice(start, start + _QUERY_ROWS)
        row, position, score = _search(block, queries[chunk], groups[chunk], k)
        counts.append(np.bincount(row, minlength=len(queries[chunk])))
        positions.append(position)
        scores.append(score)
    return _build_ranked_lists(
        np.concatenate(counts),
        block.ids.take(np.concatenate(positions)),
        np.concatenate(scores),
    )


def find_top_k_streaming(
    blocks: Iterable[ItemBlock], vectors: pa.Array, groups: pa.Array, k: int, id_type
) -> pa.StructArray:
    """Run the same search as ``find_top_k`` over a stream of item blocks."""
    queries, groups = to_matrix(vectors, np.float64), to_contiguous_array(groups)
    chunks = (
        slice(start, start + _QUERY_ROWS)
        for start in range(0, max(len(queries), 1), _QUERY_ROWS)
    )
    accumulators = [
        _TopKAccumulator(queries[chunk], groups[chunk], k, id_type) for chunk in chunks
    ]
    for block in blocks:
        for accumulator in accumulators:
            accumulator.admit(block)
    return pa.concat_arrays(
        [accumulators.pop(0).lists() for _ in range(len(accumulators))]
    )


class _TopKAccumulator:
    """Running top-k results for a batch of queries. Each query's k-th score is its threshold for the next block."""

    def __init__(self, queries: np.ndarray, groups: pa.Array, k: int, id_type):
        self._queries = queries
        self._groups = groups
        self._k = k
        self._leaders = np.full((len(queries), k), -np.inf)
        self._pairs = pa.RecordBatch.from_pylist(
            [], pa.schema({"row": "int32", "score": "double", "id": id_type})
        )
        self._arrivals = []

    def admit(self, block: ItemBlock) -> None:
        row, position, score = _search(
            block, self._queries, self._groups, self._k, self._leaders[:, 0]
        )
        if not len(row):
            return
        rank = position_in_group(row)
        merged_scores = np.pad(
            self._leaders, [(0, 0), (rank.max() + 1, 0)], constant_values=-np.inf
        )
        merged_scores[row, rank] = score
        merged_scores.partition(-self._k, axis=1)
        self._leaders[:] = merged_scores[:, -self._k :]

        new_pairs = pa.record_batch(
            [row.astype(np.int32), score, block.ids.take(position)], self._pairs.schema
        )
        self._arrivals.append(new_pairs)
        if 2 * sum(map(len, self._arrivals)) > self._leaders.size:
            self._merge()

    def lists(self) -> pa.StructArray:
        self._merge()
        top_k = self._best()
        return _build_ranked_lists(
            np.bincount(top_k["row"], minlength=len(self._queries)),
            top_k["id"],
            top_k["score"],
        )

    def _merge(self) -> None:
        """Merge buffered pairs and drop any below the k-th score. This copies all results, so merges are batched."""
        pairs, self._arrivals = pa.concat_batches([self._pairs, *self._arrivals]), []
        self._pairs = pairs.filter(
            pairs["score"].to_numpy() >= self._leaders[:, 0][pairs["row"].to_numpy()]
        )
        # Only ties at the k-th score can leave this many pairs.
        if len(self._pairs) > 2 * self._leaders.size:
            self._pairs = self._best()

    def _best(self) -> pa.RecordBatch:
        ranked = self._pairs.sort_by(
            [("row", "ascending"), ("score", "descending"), ("id", "ascending")]
        )
        return ranked.filter(position_in_group(ranked["row"].to_numpy()) < self._k)


def _build_ranked_lists(counts: np.ndarray, ids, scores) -> pa.StructArray:
    offsets = np.append(0, np.cumsum(counts)).astype(np.int32)
    list_columns = [
        pa.ListArray.from_arrays(offsets, to_contiguous_array(values))
        for values in (ids, scores)
    ]
    return pa.StructArray.from_arrays(list_columns, ["ids", "scores"])


def _row_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def _principal_axes(vectors: np.ndarray) -> np.ndarray:
    """Return the principal axes as orthonormal columns, or no columns if at least half of all axes are needed."""
    eigenvalues, axes = np.linalg.eigh(
        np.nan_to_num(vectors.T @ vectors).astype(np.float64) / len(vectors)
    )
    variance = eigenvalues.sum() - np.square(vectors.mean(axis=0)).sum()
    leading_axes = axes[:, np.cumsum(eigenvalues) > _RESIDUAL_FRACTION * variance]
    return leading_axes if 2 * leading_axes.shape[1] < len(axes) else axes[:, :0]


def _project_with_residual(vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Project each vector onto ``axes`` and append the norm of its residual.

    By the Cauchy-Schwarz inequality, the dot product of two output rows is an upper bound on that of their vectors.
    """
    if not axes.size:
        return np.empty((len(vectors), 0), np.float32)
    vectors = vectors.astype(np.float64)
    projections = vectors @ axes
    residual_norms = np.sqrt(
        _row_norms(vectors) ** 2 - _row_norms(projections) ** 2 + _SQUARED_NORM_EPSILON
    )
    return np.hstack([projections, residual_norms[:, None]], dtype=np.float32)


def _duplicate_codes(vectors: np.ndarray, k: int) -> np.ndarray:
    """Assign codes shared only by equal vectors. Vectors are compared only if more than ``k`` share a projection."""
    projections = np.einsum("ij,j->i", vectors, np.cos(np.arange(vectors.shape[1])))
    _, inverse, counts = np.unique(projections, return_inverse=True, return_counts=True)
    codes = np.arange(len(vectors))
    collisions = np.flatnonzero(counts[inverse] > k)
    codes[collisions] = collisions[distinct_rows(vectors[collisions])[1]]
    return codes


def _sparse_flatnonzero(mask: np.ndarray) -> np.ndarray:
    """Compute ``np.flatnonzero`` for a sparse mask, skipping eight false positions at a time."""
    packed_mask = np.packbits(mask)
    byte_indices = np.flatnonzero(packed_mask != 0)
    bit_indices = np.flatnonzero(np.unpackbits(packed_mask[byte_indices]).view(bool))
    return byte_indices[bit_indices >> 3] << 3 | bit_indices & 7


def _iter_tiles(
    block: ItemBlock, groups: pa.Array
) -> Iterator[tuple[np.ndarray, slice]]:
    """Yield tiles covering all pairs to score, each as query row indices and a slice of ``block.rough``."""
    row = np.repeat(np.arange(len(groups)), pc.list_value_length(groups).fill_null(0))
    group_codes = (
        pc.index_in(groups.flatten(), block.groups)
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
    group_codes, row = np.divmod(
        np.unique((group_codes * len(groups) + row)[group_codes >= 0]), len(groups)
    )
    unique_codes, first_indices = np.unique(group_codes, return_index=True)
    for group_code, rows in zip(unique_codes, np.split(row, first_indices[1:])):
        end = block.group_starts[group_code + 1]
        for start in range(block.group_starts[group_code], end, _TILE_ITEMS):
            items = slice(start, min(start + _TILE_ITEMS, end))
            step = _TILE_SCORES // (items.stop - start)
            for offset in range(0, len(rows), step):
                yield rows[offset : offset + step], items


def _search(
    block: ItemBlock,
    queries: np.ndarray,
    groups: pa.Array,
    k: int,
    min_scores: np.ndarray | float = -np.inf,
) -> tuple[np.ndarray, ...]:
    """Select candidates in single precision, then rerank them by their double-precision scores.

    A pair is pruned only if ``k`` others, or its query's ``min_scores`` entry, exceed its score by more than twice
    the worst-case rounding error, so the result matches a full double-precision search. If the block has
    projections (``outlines``), their dot products are used first as upper bounds to prune pairs.
    """
    norms = _row_norms(queries)
    divisors = np.where(norms > 0, norms, 1.0)
    approx_queries = (queries / divisors[:, None]).astype(np.float32)
    score_scales = divisors * block.scale
    tolerance = (queries.shape[1] + 4) * np.finfo(np.float32).eps
    thresholds = np.fmin(
        np.fmax(min_scores / score_scales - tolerance, -_APPROX_SCORE_RANGE),
        _APPROX_SCORE_RANGE,
    ).astype(np.float32)
    projections = _project_with_residual(approx_queries, block.axes)
    buffer = np.empty(_TILE_SCORES, np.float32)
    pending = [np.empty(0, np.int64)]
    num_new_pairs = 0

    for rows, items in _iter_tiles(block, groups):
        tile = block.rough[items]
        no_threshold = thresholds[rows] <= -_APPROX_SCORE_RANGE
        score = None
        if block.axes.size and not no_threshold.any():
            item, column = _find_candidates(
                _products(block.outlines[items], projections[rows], buffer),
                thresholds[rows] - tolerance,
            )
            if len(item) <= _HOPEFUL_SHARE * len(tile) * len(rows):
                score = np.einsum(
                    "ij,ij->i", tile.take(item, 0), approx_queries.take(rows[column], 0)
                )
        if score is None:
            scores = _products(tile, approx_queries[rows], buffer)
            # A zero query vector scores all items equally, and ties are broken by smallest id.
            scores[k:, norms[rows] == 0] = -np.inf
            if (
                len(tile) >= k
                and (
                    is_loose := no_threshold
                    | _find_loose_thresholds(scores, thresholds[rows], k)
                ).any()
            ):
                thresholds[rows[is_loose]] = np.maximum(
                    thresholds[rows[is_loose]],
                    _kth_score_lower_bound(scores, is_loose, k) - tolerance,
                )
            item, column = _find_candidates(scores, thresholds[rows])
            score = scores[item, column]
        pending.append(_packed(rows[column], score, block.positions[items][item]))
        num_new_pairs += len(item)
        if num_new_pairs > k * len(queries):
            pairs = _prune_candidates(pending, thresholds, k, tolerance)
            if len(pairs) > k * len(queries) + _PENDING_PAIRS:
                row, position, score = _rank(block, queries, *_unpack_pairs(pairs), k)
                pairs = _packed(row, score / score_scales[row], position)
            pending, num_new_pairs = [pairs], 0
    return _rank(
        block,
        queries,
        *_unpack_pairs(_prune_candidates(pending, thresholds, k, tolerance)),
        k,
    )


def _split_into_strips(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split a matrix into two views: a stack of equal-sized row strips and the remaining rows."""
    count = len(matrix) // _STRIP_ITEMS
    return (
        matrix[: count * _STRIP_ITEMS].reshape(count, _STRIP_ITEMS, matrix.shape[1]),
        matrix[count * _STRIP_ITEMS :],
    )


def _products(items: np.ndarray, queries: np.ndarray, buffer: np.ndarray) -> np.ndarray:
    """Compute scores into ``buffer``, one row per item. Multiplying in strips keeps both operands in L1 cache."""
    scores = buffer[: len(items) * len(queries)].reshape(len(items), -1)
    queries_t = np.ascontiguousarray(queries.T)
    for item_strips, score_strips in zip(
        _split_into_strips(items), _split_into_strips(scores)
    ):
        np.matmul(item_strips, queries_t, out=score_strips)
    return scores


def _find_candidates(
    scores: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the scores that meet their column's threshold.

    If the first strip suggests that matches are sparse, compute the maxima of small score buckets in one pass
    and scan only the buckets whose maximum meets the threshold.
    """
    width = len(thresholds)
    bucketed_rows = len(scores) // _SCORES_PER_MAXIMUM * _SCORES_PER_MAXIMUM
    if (
        not bucketed_rows
        or np.count_nonzero(scores[:_STRIP_ITEMS] >= thresholds)
        > _SPARSE_FRACTION * _STRIP_ITEMS * width
    ):
        return np.divmod(_sparse_flatnonzero(_reaching(scores, thresholds)), width)
    buckets = scores[:bucketed_rows].reshape(_SCORES_PER_MAXIMUM, -1)
    hit_buckets = np.flatnonzero(buckets.max(axis=0).reshape(-1, width) >= thresholds)
    offset, hit_index = np.divmod(
        np.flatnonzero(buckets.take(hit_buckets, 1) >= thresholds[hit_buckets % width]),
        max(len(hit_buckets), 1),
    )
    tail_hits = buckets.size + np.flatnonzero(scores[bucketed_rows:] >= thresholds)
    return np.divmod(
        np.concatenate([offset * buckets.shape[1] + hit_buckets[hit_index], tail_hits]),
        width,
    )


def _reaching(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Compute ``scores >= thresholds`` with one loop per strip instead of one per short row."""
    mask = np.empty(scores.shape, bool)
    tiled_thresholds = np.tile(thresholds, (_STRIP_ITEMS, 1))
    for score_strips, mask_strips in zip(
        _split_into_strips(scores), _split_into_strips(mask)
    ):
        np.greater_equal(
            score_strips, tiled_thresholds[: score_strips.shape[-2]], out=mask_strips
        )
    return mask


def _find_loose_thresholds(
    scores: np.ndarray, thresholds: np.ndarray, k: int
) -> np.ndarray:
    """Flag columns where over ``2 * k`` rows are estimated to meet the threshold, e.g. if later items score higher."""
    stride = max(1, len(scores) // _STRIP_ITEMS)
    return np.count_nonzero(scores[::stride] >= thresholds, axis=0) * stride > 2 * k


def _kth_score_lower_bound(
    scores: np.ndarray, column_mask: np.ndarray, k: int
) -> np.ndarray:
    """Return a lower bound on the k-th highest score of each column selected by ``column_mask``."""
    # Selecting from the maxima of disjoint item buckets is cheaper than using all scores, and never overestimates.
    bucket_size = max(1, len(scores) // max(4 * k, _MIN_MAXIMA))
    maxima = (
        scores[: len(scores) // bucket_size * bucket_size]
        .reshape(bucket_size, -1, scores.shape[1])
        .max(axis=0)
    )
    return np.partition(maxima[:, column_mask], -k, axis=0)[-k]


def _packed(row: np.ndarray, score: np.ndarray, position: np.ndarray) -> np.ndarray:
    quantized_score = (
        (_APPROX_SCORE_RANGE - score.astype(np.float64)) / _QUANTIZATION_STEP
    ).astype(np.int64)
    return (row << _LEVEL_BITS | quantized_score) << _POSITION_BITS | position


def _unpack_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return pairs >> (_LEVEL_BITS + _POSITION_BITS), pairs & ((1 << _POSITION_BITS) - 1)


def _prune_candidates(
    pending: list[np.ndarray], thresholds: np.ndarray, k: int, tolerance: float
) -> np.ndarray:
    """Raise ``thresholds`` in place to just below each query's k-th score and return the pairs that meet them."""
    pairs = np.concatenate(pending)
    pairs.sort()
    starts = np.searchsorted(
        pairs, np.arange(len(thresholds) + 1) << (_LEVEL_BITS + _POSITION_BITS)
    )
    upper_bounds = (
        _APPROX_SCORE_RANGE
        - (pairs >> _POSITION_BITS & ((1 << _LEVEL_BITS) - 1)).astype(np.float32)
        * _QUANTIZATION_STEP
    )
    rows_with_k = np.flatnonzero(np.diff(starts) >= k)
    thresholds[rows_with_k] = np.maximum(
        thresholds[rows_with_k],
        upper_bounds[starts[rows_with_k] + k - 1] - _QUANTIZATION_STEP - tolerance,
    )
    return pairs[upper_bounds >= np.repeat(thresholds, np.diff(starts))]


def _rank(
    block: ItemBlock, queries: np.ndarray, row: np.ndarray, position: np.ndarray, k: int
) -> tuple:
    """Rescore pairs individually, so that equal vectors tie exactly, and return each query's top ``k`` in order.

    Pairs are already sorted by row and approximate score, so only lists whose order changes are re-sorted.
    """
    score = np.empty(len(row))
    for start in range(0, len(row), _RESCORE_BATCH_SIZE):
        batch = slice(start, start + _RESCORE_BATCH_SIZE)
        score[batch] = np.einsum(
            "ij,ij->i",
            queries.take(row[batch], 0),
            block.vectors.take(position[batch], 0),
        )
    in_order = (score[1:] < score[:-1]) | (score[1:] == score[:-1]) & (
        position[1:] > position[:-1]
    )
    unsorted = np.flatnonzero(np.isin(row, row[1:][(row[1:] == row[:-1]) & ~in_order]))
    order = np.arange(len(row))
    order[unsorted] = unsorted[
        np.lexsort((position[unsorted], -score[unsorted], row[unsorted]))
    ]
    top_indices = order[position_in_group(row) < k]
    return row[top_indices], position[top_indices], 0.0 + score[top_indices]

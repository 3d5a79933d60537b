"""Slabs (named matrices with rows keyed by token) and conversions to and from ``(feature, token, vector)`` rows."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from staymatch.kernels.arrays import to_contiguous_array, to_lists, to_matrix

Slabs = dict[str, tuple[pa.Array, np.ndarray]]


def to_slabs(rows: pa.Table) -> Slabs:
    """Group rows into one slab per feature, preserving row order."""
    tables = {
        name: rows.filter(pc.equal(rows["feature"], name))
        for name in pc.unique(rows["feature"]).to_pylist()
    }
    return {
        name: (to_contiguous_array(table["token"]), to_matrix(table["vector"]))
        for name, table in tables.items()
    }


def from_slabs(
    slabs: Mapping[str, tuple[pa.Array, np.ndarray]], dtype=np.float32
) -> pa.Table:
    """Concatenate slabs into a single ``(feature, token, vector)`` table."""
    schema = pa.schema(
        {
            "feature": pa.string(),
            "token": pa.string(),
            "vector": pa.list_(pa.from_numpy_dtype(dtype)),
        }
    )
    batches = [
        pa.record_batch(
            [pa.repeat(name, len(tokens)), tokens, to_lists(np.asarray(values, dtype))],
            schema=schema,
        )
        for name, (tokens, values) in slabs.items()
    ]
    return (
        pa.Table.from_batches(batches).combine_chunks()
        if batches
        else schema.empty_table()
    )


def tensor_to_slab(tensor: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Convert a dense tensor to a slab whose tokens sort in row order."""
    return pa.array([f"{row:08d}" for row in range(len(tensor))]), tensor


def build_token_index(tokens: pa.Array) -> dict[str, int]:
    """Map each token to its row index."""
    return dict(zip(tokens.to_numpy(zero_copy_only=False), range(len(tokens))))


def sum_by_row(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum ``values`` by row index, returning the distinct ``rows`` and their sums."""
    unique_rows, inverse = np.unique(rows, return_inverse=True)
    if len(unique_rows) == len(rows):
        return rows, values
    width = values.shape[1]
    flat_indices = (inverse[:, None] * width + np.arange(width)).ravel()
    return unique_rows, np.bincount(flat_indices, values.ravel()).reshape(
        -1, width
    ).astype(values.dtype)

"""Conversions between Arrow list columns and NumPy matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MAX_PRODUCTS_PER_CHUNK = 1 << 21


def to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return a column as a single Arrow array, combining chunks if needed."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_matrix(column: pa.Array | pa.ChunkedArray, dtype=None) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    values = to_contiguous_array(column).flatten().to_numpy(zero_copy_only=False)
    return np.asarray(values, dtype).reshape(
        len(column), len(values) // max(len(column), 1)
    )


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_binary(matrix: np.ndarray) -> pa.Array:
    """Serialize a matrix to a binary column with one value per row."""
    offsets = (
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1] * matrix.itemsize
    )
    return pa.Array.from_buffers(
        pa.binary(),
        len(matrix),
        [None, *map(pa.py_buffer, (offsets, matrix.tobytes()))],
    )


def from_binary(column: pa.Array | pa.ChunkedArray, dtype) -> np.ndarray:
    """Deserialize a matrix from a non-empty column produced by ``to_binary``."""
    single_list = pa.ListArray.from_arrays(
        [0, len(column)], to_contiguous_array(column)
    )
    return np.frombuffer(
        pc.binary_join(single_list, b"")[0].as_buffer(), dtype
    ).reshape(len(column), -1)


def dictionary_encode(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode a column without nulls, returning the indices and the distinct values."""
    encoded = to_contiguous_array(column).dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def distinct_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows of a matrix and the index of each input row among them."""
    matrix = np.ascontiguousarray(matrix)
    row_bytes = matrix.view(
        np.dtype((np.void, matrix.shape[1] * matrix.itemsize))
    ).ravel()
    _, first_indices, inverse = np.unique(
        row_bytes, return_index=True, return_inverse=True
    )
    return matrix[first_indices], inverse


def split_into_chunks(matrix: np.ndarray, products_per_row: int) -> list[np.ndarray]:
    """Split a matrix into row chunks small enough to multiply with ``products_per_row`` vectors."""
    return np.array_split(
        matrix, len(matrix) * products_per_row // _MAX_PRODUCTS_PER_CHUNK + 1
    )


def position_in_group(keys: np.ndarray) -> np.ndarray:
    """Return each key's zero-based position within its group of equal keys. ``keys`` must be sorted."""
    index = np.arange(len(keys))
    run_starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
    return index - np.repeat(run_starts, np.diff(run_starts, append=len(keys)))

"""Vectorized kernels that compute 64-bit word, line and shingle hashes and winnowing fingerprints from text bytes."""

import string
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = string.whitespace.encode()
PUNCTUATION = string.punctuation.encode()
# Base for polynomial hashes modulo 2**64: the odd integer closest to 2**64 divided by the golden ratio.
BASE = np.uint64(0x9E3779B97F4A7C15)
# Block size chosen so that intermediate arrays fit in the CPU cache.
BLOCK_BYTES = 512 << 10

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Ragged(NamedTuple):
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_texts(cls, column: pa.Array) -> "Ragged":
        """Build a ragged byte array from a string or binary column. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, column: pa.Array) -> "Ragged":
        """Build a ragged array from a numeric list column. Null lists become empty rows."""
        return cls(column.flatten().to_numpy(), sizes_to_offsets(value_lengths(column)))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def sums(self) -> np.ndarray:
        """Sum the integer or boolean values in each row."""
        return np.diff(sizes_to_offsets(self.values)[self.offsets])

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean ``mask``, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def differs_from_previous(self) -> np.ndarray:
        """Return a mask of the values that start a row or differ from the previous value."""
        differs = np.ones(len(self.values) + 1, bool)
        differs[1:-1] = self.values[1:] != self.values[:-1]
        differs[self.offsets] = True
        return differs[:-1]

    def distinct(self) -> "Ragged":
        """Sort and deduplicate the values in each row."""
        sorted_rows = Ragged(self.values.copy(), self.offsets)
        for start, end in pairwise(self.offsets.tolist()):
            sorted_rows.values[start:end].sort()
        return sorted_rows.where(sorted_rows.differs_from_previous())

    def to_binary(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


class TextUnits(NamedTuple):
    """Word or line hashes, one row per text, with the start and end byte offsets of each word or line."""

    hashes: Ragged
    starts: np.ndarray
    ends: np.ndarray


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``sizes`` with a leading 0."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + sizes[i])`` for every ``i``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def value_lengths(column: pa.Array) -> np.ndarray:
    """Return the byte length of each text or the element count of each list. Nulls have length 0."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(column.type) else pc.binary_length
    )
    return length_fn(column).fill_null(0).to_numpy()


def slice_by_size(sizes: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[slice]:
    """Split rows into consecutive slices whose total size, excluding the last row, is at most ``limit``."""
    slice_starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // limit, prepend=-1)
    )
    return (
        slice(start, end)
        for start, end in pairwise([*slice_starts.tolist(), len(sizes)])
    )


def text_blocks(
    columns: Iterable[pa.Array], limit: int = BLOCK_BYTES
) -> Iterator[Ragged]:
    """Split a stream of text columns into blocks of about ``limit`` bytes."""
    for column in columns:
        for row_slice in slice_by_size(value_lengths(column), limit):
            yield Ragged.of_texts(column[row_slice])


def row_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Ragged]]:
    """Split record batches into small blocks and yield each with the bytes of its ``text`` column."""
    for batch in batches:
        for row_slice in slice_by_size(value_lengths(batch["text"])):
            yield batch[row_slice], Ragged.of_texts(batch["text"][row_slice])


def extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Extract the given byte ranges into a binary column. Ranges may overlap."""
    buffer = data.tobytes()
    return pa.array(
        [buffer[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.binary(),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte range, reading eight bytes at a time."""
    uint64_view = np.ndarray(
        len(data) + 1, "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]) * BASE
            + remaining.astype(np.uint64)
        )

    sizes = ends - starts
    hashes = hash_chunks(starts, sizes)
    long_idx = np.flatnonzero(sizes > 8)
    n_extra = (sizes[long_idx] - 1) // 8
    pos = np.repeat(starts[long_idx], n_extra) + 8 * concat_ranges(
        np.ones_like(long_idx), n_extra
    )
    hashes[long_idx] += np.add.reduceat(
        mix64(hash_chunks(pos, np.repeat(ends[long_idx], n_extra) - pos)),
        sizes_to_offsets(n_extra)[:-1],
    )
    return hashes


def hash_words(texts: Ragged, separators: bytes = WHITE_SPACE) -> TextUnits:
    """Split texts on ``separators`` (always including space), lowercase ASCII letters and hash each word."""
    translation_table = bytes.maketrans(
        string.ascii_uppercase.encode() + separators,
        string.ascii_lowercase.encode() + b" " * len(separators),
    )
    normalized = np.frombuffer(
        texts.values.tobytes().translate(translation_table), np.uint8
    )
    in_word = normalized != ord(" ")
    is_boundary = Ragged(in_word, texts.offsets).differs_from_previous()
    boundaries = np.append(np.flatnonzero(is_boundary), len(normalized))
    word_indices = np.flatnonzero(in_word[boundaries[:-1]])
    starts = boundaries[word_indices]
    ends = boundaries[word_indices + 1]
    return TextUnits(
        Ragged(
            span_hashes(normalized, starts, ends),
            np.searchsorted(starts, texts.offsets),
        ),
        starts,
        ends,
    )


def hash_lines(texts: Ragged) -> TextUnits:
    """Hash each non-empty line. The trailing LF or CRLF is included in the byte range but not in the hash."""
    data = texts.values
    boundaries = np.union1d(np.flatnonzero(data == ord("\n")) + 1, texts.offsets)
    starts, ends = boundaries[:-1], boundaries[1:]
    content_ends = ends - (data[ends - 1] == ord("\n"))
    content_ends -= (content_ends > starts) & (data[content_ends - 1] == ord("\r"))
    non_empty = content_ends > starts
    starts = starts[non_empty]
    ends = ends[non_empty]
    content_ends = content_ends[non_empty]
    return TextUnits(
        Ragged(
            span_hashes(data, starts, content_ends),
            np.searchsorted(starts, texts.offsets),
        ),
        starts,
        ends,
    )


def gram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash for each n-gram of ``width`` consecutive hashes."""
    count = max(len(hashes) - width + 1, 0)
    combined = hashes[:count].copy()
    for step in range(1, width):
        combined *= BASE
        combined += hashes[step : step + count]
    return combined


def shingle_sets(hashes: Ragged, width: int) -> Ragged:
    """Return each row's sorted, distinct ``width``-word shingles. Shorter rows have one; empty rows have none."""
    sizes = hashes.sizes
    padded = np.insert(hashes.values, np.repeat(hashes.offsets[1:], width - 1), 0)
    counts = np.where(sizes > 0, np.maximum(sizes - width + 1, 1), 0)
    starts = hashes.offsets[:-1] + np.arange(len(sizes)) * (width - 1)
    return Ragged(
        gram_hashes(padded, width)[concat_ranges(starts, counts)].view(np.int64),
        sizes_to_offsets(counts),
    ).distinct()


class WinnowedSpans(NamedTuple):
    """Spans of consecutive windows that share a selected n-gram. Positions index the sequence being winnowed."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray


def winnow(
    ngram_hashes: np.ndarray, offsets: np.ndarray, length: int, gram: int
) -> WinnowedSpans:
    """Select the minimum-hash n-gram in each window of ``length`` units within a row, taking the leftmost on ties.

    ``ngram_hashes`` holds the hash of the ``gram`` units starting at each position, and ``offsets`` holds the row
    boundaries. Selection depends only on window content, so identical windows select the same n-gram at the same
    relative position (Schleimer, Wilkerson and Aiken, "Winnowing", 2003).
    """
    minima = ngram_hashes & ~_LOW_BYTE_MASKS[4] | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    n_covered, n_candidates = 1, length - gram + 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        minima = np.minimum(minima[:-step], minima[step:])
        n_covered += step

    changes = np.flatnonzero(minima[1:] != minima[:-1]) + 1
    boundaries = np.unique(
        np.concatenate([changes, offsets, offsets - length + 1]).clip(0, len(minima))
    )
    starts = boundaries[:-1]
    ends = boundaries[1:] + length - 1
    rows = np.searchsorted(offsets, starts, "right") - 1
    within_row = ends <= offsets[rows + 1]
    anchors = (minima[starts[within_row]] & _LOW_BYTE_MASKS[4]).astype(np.int64)
    return WinnowedSpans(
        rows[within_row], starts[within_row], ends[within_row], anchors
    )


class SortedKeys:
    """A binary search index over a fixed set of hashes, with a bitmap prefilter that rejects most misses."""

    def __init__(self, keys: np.ndarray):
        self._places = np.argsort(keys).astype(np.int32)
        self._keys = keys[self._places]
        bits = min(len(keys).bit_length() + 5, 24)
        self._shift = 64 - bits
        self._filter = np.zeros(1 << bits, bool)
        self._filter[keys >> self._shift] = True

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the index of each hash in the original ``keys`` array, or -1 if it is not found."""
        flat_hashes = hashes.ravel()
        key_indices = np.full(len(flat_hashes), -1)
        candidate_indices = np.flatnonzero(
            self._filter[(flat_hashes >> self._shift).view(np.int64)]
        )
        candidates = flat_hashes[candidate_indices]
        positions = np.minimum(
            np.searchsorted(self._keys, candidates), len(self._keys) - 1
        )
        key_indices[candidate_indices] = np.where(
            self._keys[positions] == candidates, self._places[positions], -1
        )
        return key_indices.reshape(hashes.shape)

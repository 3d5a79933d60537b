"""Content-defined sampling of anchor suffixes (minimizers) that cover every window of a text."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from staymatch.llm.kernels.suffixes import common_prefix_lengths
from staymatch.llm.kernels.text import BASE, Ragged, winnow

# Number of windows processed at a time, which keeps memory usage independent of text length.
_SECTION_SIZE = 1 << 16


class AnchorSpans(NamedTuple):
    """Spans of consecutive windows that share an anchor, as byte offsets within their texts.

    ``leads`` is the anchor's offset from the start of the span. In periodic text, consecutive duplicates of a span
    are dropped and ``echo_ends`` holds the end offset of the last duplicate. It is 0 if there are none.
    """

    rows: np.ndarray
    keys: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    leads: np.ndarray
    echo_ends: np.ndarray


class AnchorFinder:
    """Anchors each window of ``length`` bytes at its ``gram``-byte substring with the minimum hash."""

    def __init__(self, length: int, gram: int):
        self._length, self._gram = length, gram
        self._powers, self._inverses = (
            np.cumprod(np.full(_SECTION_SIZE + length, base, np.uint64))
            for base in (BASE, pow(int(BASE), -1, 1 << 64))
        )
        # An extra factor of the base mixes an n-gram's first byte into the high bits, which determine the minimum.
        self._inverses *= BASE

    def stretches(self, texts: Ragged) -> Iterator[AnchorSpans]:
        """Group the windows of ``texts`` into spans that share an anchor."""
        for section_start in range(
            0, len(texts.values) - self._length + 1, _SECTION_SIZE
        ):
            data = texts.values[
                section_start : section_start + _SECTION_SIZE + self._length - 1
            ]
            offsets = texts.offsets - section_start
            hashes = self._gram_hashes(data)
            rows, starts, ends, anchors = winnow(
                hashes, offsets, self._length, self._gram
            )
            keys = hashes[anchors].view(np.int64)
            sizes = ends - starts

            candidates = np.flatnonzero(
                (keys[1:] == keys[:-1])
                & (sizes[1:] == sizes[:-1])
                & (rows[1:] == rows[:-1])
            )
            is_new = np.ones(len(rows) + 1, bool)
            is_new[candidates + 1] = (
                common_prefix_lengths(
                    data, starts[candidates], starts[candidates + 1], sizes[candidates]
                )
                < sizes[candidates]
            )
            boundaries = np.flatnonzero(is_new)
            first, last = boundaries[:-1], boundaries[1:] - 1

            text_starts = offsets[rows[first]]
            repeat_ends = np.where(last > first, ends[last] - text_starts, 0)
            span_offsets = (
                starts[first] - text_starts,
                ends[first] - text_starts,
                anchors[first] - starts[first],
                repeat_ends,
            )
            yield AnchorSpans(
                rows[first],
                keys[first],
                *(values.astype(np.int32) for values in span_offsets)
            )

    def _gram_hashes(self, data: np.ndarray) -> np.ndarray:
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self._powers[: len(data)] * data, out=prefix_sums[1:])
        hashes = prefix_sums[self._gram :] - prefix_sums[: -self._gram]
        hashes *= self._inverses[: len(hashes)]
        return hashes

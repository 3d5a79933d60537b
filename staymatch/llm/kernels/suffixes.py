"""Sparse suffix arrays, built with hash-based comparisons and used to detect duplicate windows."""

from itertools import count

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from staymatch.llm.kernels.text import Ragged

# A prime small enough that the product of two residues fits in 64 bits.
MODULUS = 2**31 - 1
_COMPARED_BYTES = 1 << 20


def common_prefix_lengths(
    data: np.ndarray, first: np.ndarray, second: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Compare bytes at ``first`` and ``second`` to get longest common prefix (LCP) lengths, capped at ``limits``."""
    width = limits.max(initial=0) + 1
    windows = sliding_window_view(
        np.concatenate([data, np.zeros(width, np.uint8)]), width
    )
    lcp = np.empty(len(first), np.int64)
    batch_size = _COMPARED_BYTES // width + 1
    for start in range(0, len(first), batch_size):
        batch = slice(start, start + batch_size)
        mismatches = windows[first[batch]] != windows[second[batch]]
        mismatches[:, -1] = True
        lcp[batch] = mismatches.argmax(1)
    return np.minimum(lcp, limits)


class PrefixHashes:
    """Polynomial prefix hashes of a byte array, for constant-time substring equality checks."""

    def __init__(self, data: np.ndarray, base: int, modulus: int):
        self._modulus = modulus
        self._powers = np.ones(1, np.int64)
        while len(self._powers) <= len(data):
            next_powers = self._powers[: len(data) + 1 - len(self._powers)] * pow(
                base, len(self._powers), modulus
            )
            self._powers = np.concatenate([self._powers, self._reduced(next_powers)])
        self._sums = np.zeros(len(data) + 1, np.int64)
        np.cumsum(self._reduced(self._powers[:-1] * data), out=self._sums[1:])

    def _reduced(self, values: np.ndarray) -> np.ndarray:
        """Apply the modulus in place. In NumPy, floor division by a constant is several times faster than ``%``."""
        multiples = values // self._modulus
        multiples *= self._modulus
        values -= multiples
        return values

    def _scaled(
        self, starts: np.ndarray, sizes: np.ndarray, other_starts: np.ndarray
    ) -> np.ndarray:
        return self._reduced(
            self._reduced(self._sums[starts + sizes] - self._sums[starts])
            * self._powers[other_starts]
        )

    def extensions(
        self, first: np.ndarray, second: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Compute ``common_prefix_lengths`` by binary search on the hashes. Collisions can cause overestimates."""
        low, high = np.zeros_like(limits), limits
        for _ in range(int(limits.max(initial=0)).bit_length()):
            middle = (low + high + 1) // 2
            hashes_match = self._scaled(first, middle, second) == self._scaled(
                second, middle, first
            )
            low = np.where(hashes_match, middle, low)
            high = np.where(hashes_match, high, middle - 1)
        return low


class Suffixes:
    """Suffixes of ``data`` at ``starts``, truncated to ``sizes`` bytes. Contiguous ``groups`` are sorted separately."""

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        groups: np.ndarray,
    ):
        self._data = data
        self._starts = starts
        self._sizes = sizes
        self._groups = groups

    def sort(self, modulus: int = MODULUS) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array and each entry's LCP length with its predecessor (-1 for the first in a group).

        Adjacent entries are verified by byte comparison. If a hash collision put any out of order, the sort is
        retried with a different base, so the result is exact.
        """
        inner_positions = np.flatnonzero(self._groups[1:] == self._groups[:-1]) + 1
        for attempt in count():
            base = int(np.random.default_rng(attempt).integers(2, modulus))
            order = self._merge_sort(PrefixHashes(self._data, base, modulus))
            previous = order[inner_positions - 1]
            current = order[inner_positions]
            lcp = common_prefix_lengths(self._data, *self._operands(previous, current))
            if (self._differences(previous, current, lcp) <= 0).all():
                lcp_array = np.full(len(order), -1)
                lcp_array[inner_positions] = lcp
                return order, lcp_array

    def _operands(
        self, first: np.ndarray, second: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return (
            self._starts[first],
            self._starts[second],
            np.minimum(self._sizes[first], self._sizes[second]),
        )

    def _differences(
        self, first: np.ndarray, second: np.ndarray, lcp: np.ndarray
    ) -> np.ndarray:
        """Compare suffixes by the byte after their common prefix. Negative means ``first`` sorts before ``second``."""

        def get_next_byte(suffixes: np.ndarray) -> np.ndarray:
            byte = self._data.take(self._starts[suffixes] + lcp, mode="clip").astype(
                np.int16
            )
            return np.where(lcp < self._sizes[suffixes], byte, -1)

        return get_next_byte(first) - get_next_byte(second)

    def _merge_sort(self, hashes: PrefixHashes) -> np.ndarray:
        """Merge sort bottom-up, vectorized per level. Binary search gives each suffix's rank in the adjacent run."""
        order = positions = np.arange(len(self._groups))
        group_starts, group_ends = (
            np.searchsorted(self._groups, self._groups, side)
            for side in ("left", "right")
        )
        run_length = 1
        while run_length < (group_ends - group_starts).max(initial=0):
            start = positions - (positions - group_starts) % (2 * run_length)
            middle = np.minimum(start + run_length, group_ends)
            end = np.minimum(start + 2 * run_length, group_ends)
            in_right_run = positions >= middle
            low = np.where(in_right_run, start, middle)
            high = np.where(in_right_run, middle, end)
            while len(active := np.flatnonzero(low < high)):
                probes = (low[active] + high[active]) // 2
                other, current = order[probes], order[active]
                differences = self._differences(
                    other, current, hashes.extensions(*self._operands(other, current))
                )
                precedes = (differences < 0) | (differences == 0) & in_right_run[active]
                low[active[precedes]], high[active[~precedes]] = (
                    probes[precedes] + 1,
                    probes[~precedes],
                )
            order = order[np.argsort(positions + low - middle, kind="stable")]
            run_length *= 2
        return order


def classify_windows(
    spans: Ragged, anchor_offsets: np.ndarray, groups: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find duplicate windows of ``length`` bytes across spans aligned at their ``anchor_offsets``.

    Returns two masks, where entry ``[i, shift]`` describes the window starting ``shift`` bytes before the anchor
    of span ``i``: whether it has a duplicate in its group, and whether it is the representative of its equal windows.

    Only the suffixes at the anchors are sorted, once forward and once backward. Two windows are equal when they share
    an LCP interval in both orders: at least ``length - shift`` common bytes forward and ``shift`` bytes backward.
    """
    data = spans.values
    sizes = spans.sizes
    num_spans = len(anchor_offsets)
    anchors = spans.offsets[:-1] + anchor_offsets
    forward_order, forward_lcp = Suffixes(
        data, anchors, np.minimum(sizes - anchor_offsets, length), groups
    ).sort()
    backward_order, backward_lcp = Suffixes(
        data[::-1].copy(), len(data) - anchors, anchor_offsets, groups
    ).sort()
    backward_ranks = np.argsort(backward_order)[forward_order]
    max_shifts = anchor_offsets[forward_order]
    min_shifts = (anchor_offsets - sizes + length)[forward_order]

    is_duplicate, is_representative = np.zeros(
        (2, anchor_offsets.max() + 1, num_spans), bool
    )
    for shift in range(min_shifts.min(), max_shifts.max() + 1):
        active = np.flatnonzero((min_shifts <= shift) & (shift <= max_shifts))
        window_keys = (
            np.cumsum(forward_lcp < length - shift)[active] * num_spans
            + np.cumsum(backward_lcp < shift)[backward_ranks[active]]
        )
        order = np.argsort(window_keys, kind="stable")
        span_ids = forward_order[active[order]]
        is_new = np.diff(window_keys[order], prepend=-1, append=-1) != 0
        is_representative[shift, span_ids] = is_new[:-1]
        is_duplicate[shift, span_ids] = ~(is_new[:-1] & is_new[1:])
    return is_duplicate.T, is_representative.T


def covered_ranges(
    window_mask: np.ndarray, anchor_offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the span index and span-relative byte range of each run of windows in a ``classify_windows`` mask."""
    span_ids, boundaries = np.nonzero(np.diff(window_mask, prepend=False, append=False))
    span_ids = span_ids[::2]
    shift_starts = boundaries[::2]
    shift_ends = boundaries[1::2]
    return (
        span_ids,
        anchor_offsets[span_ids] - shift_ends + 1,
        anchor_offsets[span_ids] - shift_starts + length,
    )

"""Near-duplicate passage search using sliding-window SimHash, multi-index Hamming search and exact verification."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from staymatch.llm.kernels.text import (
    PUNCTUATION,
    WHITE_SPACE,
    Ragged,
    SortedKeys,
    gram_hashes,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    hash_words,
)

# Each fingerprint is indexed as eight one-byte blocks.
_NUM_BLOCKS = 8
_MAX_WORD_WEIGHT = 16
_WINDOWS_PER_CHUNK = 2048


@dataclass(frozen=True)
class SimilarityOptions:
    """Criteria for treating a document window as a near-duplicate of an item.

    Text is split into words on ASCII whitespace and punctuation, and A-Z is lowercased. Each shingle of
    ``shingle_words`` words is weighted by their byte length, capped at 16 per word, as long words are more distinctive.
    A window matches if its 64-bit fingerprint is within Hamming distance ``radius`` of the item's and the weighted
    Jaccard similarity of their shingles is at least ``threshold``. An exact duplicate has distance 0. A window at the
    default threshold has a distance of about 10 and falls within the default radius 97% of the time.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 15

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 <= self.radius <= 64
        ):
            raise ValueError(f"Not a usable resemblance: {self}")


class Shingles(NamedTuple):
    """Ordered shingle hashes for a batch of texts, with their weights and byte ranges."""

    hashes: Ragged
    weights: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: Ragged, width: int) -> "Shingles":
        hashes, starts, ends = hash_words(texts, WHITE_SPACE + PUNCTUATION)
        counts = np.maximum(hashes.sizes - width + 1, 0)
        first_words = concat_ranges(hashes.offsets[:-1], counts)
        cum_weights = sizes_to_offsets(np.minimum(ends - starts, _MAX_WORD_WEIGHT))
        shingles = Ragged(
            gram_hashes(hashes.values, width)[first_words], sizes_to_offsets(counts)
        )
        return cls(
            shingles,
            cum_weights[first_words + width] - cum_weights[first_words],
            starts[first_words],
            ends[first_words + width - 1],
        )

    def votes(self, positions: np.ndarray) -> np.ndarray:
        """Return per-bit prefix sums over the shingles at ``positions``: +weight if the bit is set, else -weight."""
        bits = (
            np.unpackbits(mix64(self.hashes.values[positions]).view(np.uint8))
            .view(np.int8)
            .reshape(-1, 64)
        )
        votes = np.zeros((len(positions) + 1, 64), np.int32)
        np.cumsum(
            (2 * bits - 1) * self.weights[positions, None].astype(np.int32),
            axis=0,
            out=votes[1:],
        )
        return votes


def compute_fingerprints(
    votes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute the SimHash of each shingle range from the prefix sums in ``votes`` (Charikar, 2002)."""
    return np.packbits(votes[ends] - votes[starts] > 0).view(np.uint64)


class HammingIndex:
    """Finds every fingerprint within ``radius`` bits of a query (Norouzi et al., "Multi-Index Hashing", 2012).

    A match must have a block within ``radius // 8`` bits of the query's, so blocks are indexed under all such values.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._prints, self._radius = fingerprints, radius
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(256)) <= radius // _NUM_BLOCKS
        )
        keys = (self._keys(fingerprints)[:, :, None] ^ flip_masks).ravel()
        self._filed = (
            np.argsort(keys, kind="stable") // (_NUM_BLOCKS * len(flip_masks))
        ).astype(np.int32)
        self._firsts = sizes_to_offsets(
            np.bincount(keys, minlength=256 * _NUM_BLOCKS)
        ).astype(np.int32)

    @staticmethod
    def _keys(fingerprints: np.ndarray) -> np.ndarray:
        return fingerprints.view(np.uint8).reshape(-1, _NUM_BLOCKS) + 256 * np.arange(
            _NUM_BLOCKS
        )

    def near(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and fingerprint indices of all pairs within the radius, nearest first."""
        pair_keys = []
        for keys in self._keys(queries).T:
            sizes = self._firsts[keys + 1] - self._firsts[keys]
            query_ids = np.repeat(np.arange(len(keys)), sizes)
            fingerprint_ids = self._filed[concat_ranges(self._firsts[keys], sizes)]
            within_radius = (
                np.bitwise_count(queries[query_ids] ^ self._prints[fingerprint_ids])
                <= self._radius
            )
            pair_keys.append(
                query_ids[within_radius] * len(self._prints)
                + fingerprint_ids[within_radius]
            )
        query_ids, fingerprint_ids = np.divmod(
            np.unique(np.concatenate(pair_keys)), len(self._prints)
        )
        order = np.argsort(
            np.bitwise_count(queries[query_ids] ^ self._prints[fingerprint_ids]),
            kind="stable",
        )
        return query_ids[order], fingerprint_ids[order]


class Passage(NamedTuple):
    """The window of text ``row`` that best matches ``item``, as byte offsets within that text."""

    row: int
    item: int
    similarity: float
    start: int
    end: int


class ItemIndex:
    """Reference items, with one Hamming index per shingle count. Items shorter than one shingle never match."""

    def __init__(self, items: Ragged, options: SimilarityOptions):
        self._rule = options
        self._items = Shingles.of(items, options.shingle_words)._replace(
            starts=None, ends=None
        )
        self._known = SortedKeys(np.unique(self._items.hashes.values))
        sizes = self._items.hashes.sizes
        fingerprints = np.zeros(len(sizes), np.uint64)
        for item in np.flatnonzero(sizes):
            fingerprints[item] = compute_fingerprints(
                self._items.votes(self._places(item)), 0, -1
            )[0]
        self._by_size = {}
        for size in np.unique(sizes[sizes > 0]).tolist():
            item_ids = np.flatnonzero(sizes == size)
            self._by_size[size] = item_ids, HammingIndex(
                fingerprints[item_ids], options.radius
            )

    def _places(self, item: int) -> np.ndarray:
        return np.arange(*self._items.hashes.offsets[item : item + 2])

    def search(self, texts: Ragged) -> list[Passage]:
        """Return the most similar passage for each matching (text, item) pair."""
        shingles = Shingles.of(texts, self._rule.shingle_words)
        best_matches = {}
        for row, item, start, end in self._candidates(shingles):
            current_best = best_matches.get(
                (row, item), (self._rule.threshold, -np.inf)
            )
            if (
                current_best[0] < 1
                and (
                    candidate := (
                        self._similarity(shingles, start, end, item),
                        -start,
                        end,
                    )
                )
                > current_best
            ):
                best_matches[row, item] = candidate
        text_starts = texts.offsets
        return [
            Passage(
                row,
                item,
                similarity,
                shingles.starts[-neg_start] - text_starts[row],
                shingles.ends[end - 1] - text_starts[row],
            )
            for (row, item), (similarity, neg_start, end) in best_matches.items()
        ]

    def _candidates(self, shingles: Shingles) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(row, item, start, end)`` for each window of shingles within the Hamming radius of an item.

        A window has the item's size, or covers the whole text if that is shorter. Windows with too little weight in
        indexed shingles cannot meet the threshold, so they are pruned before fingerprinting.
        """
        offsets = shingles.hashes.offsets
        threshold = self._rule.threshold - 1e-9
        cum_weights = sizes_to_offsets(shingles.weights)
        is_indexed = self._known.find(shingles.hashes.values) >= 0
        cum_indexed_weights = sizes_to_offsets(shingles.weights * is_indexed)
        candidate_rows = np.flatnonzero(np.diff(cum_indexed_weights[offsets]))
        counts = shingles.hashes.sizes[candidate_rows]
        all_starts = concat_ranges(offsets[candidate_rows], counts)
        all_rows = np.repeat(candidate_rows, counts)

        def get_window_ends(
            starts: np.ndarray, rows: np.ndarray, size: int
        ) -> np.ndarray:
            return np.minimum(starts + size, offsets[rows + 1])

        def prefilter_starts(
            starts: np.ndarray, rows: np.ndarray, min_size: int, max_size: int
        ) -> np.ndarray:
            """Return the indices of ``starts`` where a window in the given size range could match."""
            fits = (starts + min_size <= offsets[rows + 1]) | (starts == offsets[rows])
            min_weight = threshold * (
                cum_weights[get_window_ends(starts, rows, min_size)]
                - cum_weights[starts]
            )
            return np.flatnonzero(
                fits
                & (
                    cum_indexed_weights[get_window_ends(starts, rows, max_size)]
                    - cum_indexed_weights[starts]
                    >= min_weight
                )
            )

        for size_bucket in {size.bit_length() for size in self._by_size}:
            sizes = [size for size in self._by_size if size.bit_length() == size_bucket]
            candidates = prefilter_starts(all_starts, all_rows, sizes[0], sizes[-1])
            for chunk_start in range(0, len(candidates), _WINDOWS_PER_CHUNK):
                starts, rows = (
                    values[candidates[chunk_start : chunk_start + _WINDOWS_PER_CHUNK]]
                    for values in (all_starts, all_rows)
                )
                # Accumulate votes once over the shingles these windows cover, skipping the gaps between them.
                steps = np.minimum(np.diff(starts, append=offsets[-1]), sizes[-1])
                votes = shingles.votes(concat_ranges(starts, steps))
                vote_offsets = sizes_to_offsets(steps)
                for size in sizes:
                    if len(selected := prefilter_starts(starts, rows, size, size)):
                        item_ids, index = self._by_size[size]
                        start = starts[selected]
                        row = rows[selected]
                        end = get_window_ends(starts[selected], rows[selected], size)
                        window_ids, fingerprint_ids = index.near(
                            compute_fingerprints(
                                votes,
                                vote_offsets[selected],
                                vote_offsets[selected] + end - start,
                            )
                        )
                        matches = (
                            row[window_ids],
                            item_ids[fingerprint_ids],
                            start[window_ids],
                            end[window_ids],
                        )
                        yield from zip(*(values.tolist() for values in matches))

    def _similarity(self, shingles: Shingles, start: int, end: int, item: int) -> float:
        """Compute the weighted Jaccard similarity of a window and an item, treating their shingles as multisets."""
        positions = self._places(item)
        hashes = np.concatenate(
            [shingles.hashes.values[start:end], self._items.hashes.values[positions]]
        )
        weights = np.concatenate(
            [shingles.weights[start:end], -self._items.weights[positions]]
        )
        total_weight = np.abs(weights).sum()
        unmatched_weight = np.abs(
            np.bincount(np.unique_inverse(hashes)[1], weights)
        ).sum()
        return float(
            (total_weight - unmatched_weight) / (total_weight + unmatched_weight)
        )

"""An array-backed SentencePiece vocabulary and the per-character Viterbi step used for segmentation."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from staymatch.llm.kernels.text import (
    BASE,
    Ragged,
    SortedKeys,
    sizes_to_offsets,
    concat_ranges,
    span_hashes,
)

# Subtracted from the lowest piece score to get the score of an unknown character, as in SentencePiece.
_UNKNOWN_PENALTY = 10.0
_NO_MERGE_RANK = np.iinfo(np.int32).max


def hash_characters(texts: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return a row of character hashes for each UTF-8 text, and the byte width of each character."""
    is_boundary = np.append(texts.values & 0xC0 != 0x80, True)
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    hashes = span_hashes(texts.values, boundaries[:-1], boundaries[1:])
    return Ragged(hashes, np.searchsorted(boundaries, texts.offsets)), np.diff(
        boundaries
    )


class PieceTable:
    """A lookup table of vocabulary pieces, with IDs in input order and spaces stored as literal spaces.

    Arrays have two extra entries: ``unknown`` for an out-of-vocabulary character, and -1 for any other lookup miss.

    In a unigram model, scores are log probabilities and the search maximizes their sum. With ``merged``, they are
    byte-pair encoding (BPE) merge priorities. BPE yields the unique segmentation in which no adjacent pieces would
    have merged across their boundary, so the same search finds it once such pairs are excluded.
    """

    def __init__(self, vocab: Sequence[str], scores: Sequence[float], merged: bool):
        texts = Ragged.of_texts(pa.array(vocab, pa.string()))
        scores = np.array(scores, float)
        chars, _ = hash_characters(texts)
        self.unknown = len(scores)
        self.longest = int(chars.sizes.max())
        self.lengths = np.append(chars.sizes, [1, 1])
        self.scores = np.append(scores, [scores.min() - _UNKNOWN_PENALTY, -np.inf])

        self._powers = BASE ** np.arange(self.longest + 1, dtype=np.uint64)
        exponents = (
            np.repeat(chars.offsets[1:], chars.sizes) - np.arange(len(chars.values)) - 1
        )
        hashes = np.add.reduceat(
            chars.values * self._powers[exponents], chars.offsets[:-1]
        )
        self._keys = SortedKeys(hashes)
        self._hashes = np.append(hashes, [BASE, BASE])

        inner_positions = concat_ranges(texts.offsets[:-1] + 1, texts.sizes - 1)
        self._parts = np.ones((256, 256), bool)
        self._parts[
            texts.values[inner_positions], texts.values[inner_positions - 1]
        ] = False
        self._parts[0x80:0xC0] = False

        self.merged = merged
        if merged:
            self._derive_merges(vocab, scores)

    def pretokenize(
        self, texts: Ragged, dummy_prefix: bool
    ) -> tuple[pa.Array, np.ndarray]:
        """Split texts into words that can be segmented independently. Return the words and the count per text.

        Splits occur between bytes that are never adjacent within a piece, such as a letter followed by a space.
        """
        needs_prefix = (texts.sizes > 0) & dummy_prefix
        data = np.insert(texts.values, texts.offsets[:-1][needs_prefix], ord(" "))
        offsets = texts.offsets + sizes_to_offsets(needs_prefix)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._parts.take(
            np.ndarray(max(len(data) - 1, 0), "<u2", data, strides=1)
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return Ragged(data, boundaries).to_binary(), np.diff(
            np.searchsorted(boundaries, offsets)
        )

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Map substring hashes to piece IDs. Misses are -1, or ``unknown`` in the last, single-character column."""
        piece_ids = self._keys.find(hashes)
        piece_ids[piece_ids[:, -1] < 0, -1] = self.unknown
        return piece_ids

    def _derive_merges(self, vocab: Sequence[str], scores: np.ndarray) -> None:
        """Recover each piece's final merge pair, shortest first. Multi-character pieces without one are unreachable."""
        self._ranks = np.append(
            np.unique_inverse(-scores).inverse_indices, [_NO_MERGE_RANK, _NO_MERGE_RANK]
        )
        self._made_at = np.where(self.lengths > 1, self._ranks, -1)
        self._halves = np.full((2, len(self.lengths)), -1)
        piece_to_id = {piece: piece_id for piece_id, piece in enumerate(vocab)}
        is_reachable = self.lengths == 1
        splits = [
            (piece_id, piece_to_id[piece[:split_at]], piece_to_id[piece[split_at:]])
            for piece, piece_id in piece_to_id.items()
            for split_at in range(1, len(piece))
            if piece[:split_at] in piece_to_id and piece[split_at:] in piece_to_id
        ]
        splits = np.array(splits, np.int64).reshape(-1, 3)
        for length in range(2, self.longest + 1):
            candidates = splits[
                (self.lengths[splits[:, 0]] == length)
                & is_reachable[splits[:, 1:]].all(1)
            ]
            merged_ids, *merge_pairs = candidates[
                ~self.would_merge(candidates[:, 1], candidates[:, 2], deadline=0)
            ].T
            if (self._made_at[np.array(merge_pairs)] > self._ranks[merged_ids]).any():
                raise ValueError(
                    "The model ranks a merge before one that it depends on"
                )
            self._halves[:, merged_ids], is_reachable[merged_ids] = merge_pairs, True
        self.scores[~is_reachable] = -np.inf

    def would_merge(
        self, left: np.ndarray, right: np.ndarray, deadline: int = _NO_MERGE_RANK
    ) -> np.ndarray:
        """Return whether a BPE merge would cross the boundary between each pair of pieces.

        The pieces' own merges are undone in reverse order. At each step, the symbols at the boundary would have
        merged if their merge ranks before the one just undone. Ties go to the leftmost merge.
        """
        has_merge = np.zeros(len(left), bool)
        pending = np.arange(len(left))
        while len(pending):
            merged_ids = self._keys.find(
                self._hashes[left] * self._powers[self.lengths[right]]
                + self._hashes[right]
            )
            crosses_boundary = self._ranks[merged_ids] < deadline
            has_merge[pending[crosses_boundary]] = True
            left_ranks = self._made_at[left]
            right_ranks = self._made_at[right]
            unresolved = np.flatnonzero(
                ~crosses_boundary & (np.maximum(left_ranks, right_ranks) >= 0)
            )
            undo_left = (left_ranks > right_ranks)[unresolved]
            deadline = np.maximum(left_ranks, right_ranks + 1)[unresolved]
            pending = pending[unresolved]
            left = left[unresolved]
            right = right[unresolved]
            left = np.where(undo_left, self._halves[1][left], left)
            right = np.where(undo_left, right, self._halves[0][right])
        return has_merge


class Frontier(NamedTuple):
    """Viterbi state for a batch of prefixes, with one row per prefix and one column per candidate piece start.

    Each entry holds the best score and last piece up to that position, and the hash of the text after it.
    """

    scores: np.ndarray
    lasts: np.ndarray
    hashes: np.ndarray

    @classmethod
    def empty(cls, pieces: PieceTable, rows: int) -> "Frontier":
        return cls(
            np.zeros((rows, 1)),
            np.full((rows, 1), pieces.unknown),
            np.zeros((rows, 1), np.uint64),
        )

    def take(self, rows: np.ndarray) -> "Frontier":
        return Frontier(*(field[rows] for field in self))

    def extended(self, pieces: PieceTable, chars: np.ndarray) -> "Frontier":
        """Return the state after appending one character to each prefix. Ties go to the longest last piece."""
        hashes = self.hashes * BASE + chars[:, None]
        piece_ids = pieces.lookup(hashes)
        path_scores = self.scores + pieces.scores[piece_ids]
        if pieces.merged:
            candidates = np.flatnonzero(path_scores > -np.inf)
            path_scores.put(
                candidates[
                    pieces.would_merge(
                        self.lasts.take(candidates), piece_ids.take(candidates)
                    )
                ],
                -np.inf,
            )

        best = path_scores.argmax(1)[:, None]
        window = slice(int(hashes.shape[1] == pieces.longest), None)
        return Frontier(
            np.hstack(
                [self.scores[:, window], np.take_along_axis(path_scores, best, 1)]
            ),
            np.hstack([self.lasts[:, window], np.take_along_axis(piece_ids, best, 1)]),
            np.hstack([hashes[:, window], np.zeros((len(chars), 1), np.uint64)]),
        )

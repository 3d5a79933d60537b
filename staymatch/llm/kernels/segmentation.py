"""Vectorized subword segmentation: batched Viterbi decoding and trie-based token counting."""

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from staymatch.llm.kernels.pieces import Frontier, PieceTable, hash_characters
from staymatch.llm.kernels.text import (
    Ragged,
    gram_hashes,
    sizes_to_offsets,
    value_lengths,
    slice_by_size,
    text_blocks,
)

# Words are deduplicated within batches of this size, so each distinct word is segmented once per batch.
_POOLED_BYTES = 16 << 20
_CHUNK_BYTES = 256 << 10
# Longer words are too rare to batch by exact length, so they are padded to a power of two.
_MAX_UNPADDED_LENGTH = 16
# Longer words are segmented individually, as too few share a batch to amortize the per-character step.
_MAX_BATCHED_LENGTH = 512
_POSITIONS_PER_CHUNK = 1 << 14


def dictionary_encode_words(
    column: pa.Array, pieces: PieceTable, dummy_prefix: bool
) -> Iterator[tuple[pa.Array, Ragged]]:
    """For each consecutive batch of texts, yield its distinct words and a row of dictionary indices per text."""
    for rows in slice_by_size(value_lengths(column), _POOLED_BYTES):
        words, counts = zip(
            *(
                pieces.pretokenize(texts, dummy_prefix)
                for texts in text_blocks([column[rows]])
            )
        )
        words = pa.chunked_array(words).dictionary_encode().combine_chunks()
        yield words.dictionary, Ragged(
            words.indices.to_numpy(), sizes_to_offsets(np.concatenate(counts))
        )


def viterbi(words: Ragged, pieces: PieceTable) -> np.ndarray:
    """Return the ID of the piece ending at each byte, or -1. Every byte of an unknown character gets ``unknown``."""
    chars, widths = hash_characters(words)
    lengths = chars.sizes
    padded_lengths = np.where(
        lengths > _MAX_UNPADDED_LENGTH, 1 << np.frexp(lengths - 1)[1], lengths
    )
    ids_by_char = np.full(len(widths), -1, np.int32)
    for word in np.flatnonzero(lengths > _MAX_BATCHED_LENGTH):
        ids_by_char[chars.offsets[word] : chars.offsets[word + 1]] = _segment_long_word(
            chars.row(word), pieces
        )
    for length in np.unique(padded_lengths[lengths <= _MAX_BATCHED_LENGTH]).tolist():
        bucket = np.flatnonzero(padded_lengths == length)
        for batch in slice_by_size(padded_lengths[bucket], _CHUNK_BYTES):
            starts = chars.offsets[bucket[batch]]
            remaining = lengths[bucket[batch]]
            frontier = Frontier.empty(pieces, len(starts))
            backpointers = np.empty((remaining.max(), len(starts)), np.int32)
            for position, pointers in enumerate(backpointers):
                frontier = frontier.extended(
                    pieces, chars.values.take(starts + position, mode="clip")
                )
                pointers[:] = frontier.lasts[:, -1]

            rows = np.arange(len(starts))
            while len(rows):
                ids_by_char[starts[rows] + remaining - 1] = last_ids = backpointers[
                    remaining - 1, rows
                ]
                remaining = remaining - pieces.lengths[last_ids]
                rows = rows[remaining > 0]
                remaining = remaining[remaining > 0]

    ids_by_byte = np.repeat(
        np.where(ids_by_char == pieces.unknown, ids_by_char, -1), widths
    )
    ids_by_byte[np.cumsum(widths) - 1] = ids_by_char
    return ids_by_byte


def _segment_long_word(chars: np.ndarray, pieces: PieceTable) -> np.ndarray:
    """Run Viterbi on one long word with batched lookups. Return the piece ID ending at each character, or -1."""
    lengths = pieces.lengths.tolist()
    piece_scores = pieces.scores.tolist()
    would_merge = cache(
        lambda left, right: pieces.merged
        and pieces.would_merge(np.array([left]), np.array([right]))[0]
    )
    scores, backpointers = [0.0], [pieces.unknown]
    padded = np.concatenate([np.ones(pieces.longest, np.uint64), chars])
    for chunk_start in range(pieces.longest, len(padded), _POSITIONS_PER_CHUNK):
        sizes = range(pieces.longest, 0, -1)
        hashes = [
            gram_hashes(
                padded[chunk_start - size + 1 : chunk_start + _POSITIONS_PER_CHUNK],
                size,
            )
            for size in sizes
        ]
        for candidate_ids in pieces.lookup(np.column_stack(hashes)).tolist():
            best_score, best_id = -np.inf, -1
            for piece_id in candidate_ids:
                if (
                    piece_id >= 0
                    and (
                        path_score := scores[-lengths[piece_id]]
                        + piece_scores[piece_id]
                    )
                    > best_score
                ):
                    if not would_merge(backpointers[-lengths[piece_id]], piece_id):
                        best_score, best_id = path_score, piece_id
            scores.append(best_score)
            backpointers.append(best_id)
        del scores[: -pieces.longest]

    ids_by_char = np.full(len(chars), -1)
    position = len(chars)
    while position:
        ids_by_char[position - 1] = backpointers[position]
        position -= lengths[backpointers[position]]
    return ids_by_char


def count_tokens_with_trie(words: pa.Array, pieces: PieceTable) -> np.ndarray:
    """Return the token count of each distinct word. Unknown characters count as one token per byte.

    Very long words are segmented separately, since they would only add chains of unshared nodes to the trie.
    """
    counts = np.zeros(len(words), np.int64)
    is_long = value_lengths(words) > _MAX_BATCHED_LENGTH
    long_words = Ragged.of_texts(words.filter(is_long))
    counts[is_long] = Ragged(
        viterbi(long_words, pieces) >= 0, long_words.offsets
    ).sums()
    order = pc.sort_indices(words).to_numpy()
    order = order[~is_long[order]]
    for batch in slice_by_size(value_lengths(words)[order], _CHUNK_BYTES):
        counts[order[batch]] = _walk_trie(
            Ragged.of_texts(words.take(order[batch])), pieces
        )
    return counts


def _walk_trie(words: Ragged, pieces: PieceTable) -> np.ndarray:
    """Count tokens by building a trie of sorted words breadth-first, scoring each node once from its parent.

    Words with a common prefix are adjacent, so a new node starts wherever a word diverges from the previous one.
    """
    chars, widths = hash_characters(words)
    active_words = np.arange(len(chars.sizes))
    nodes = np.zeros_like(active_words)
    positions = chars.offsets[:-1]
    terminal_counts = np.zeros_like(active_words)
    frontier = Frontier.empty(pieces, 1)
    counts = np.zeros((1, 1), np.int64)
    while len(active_words):
        labels = chars.values[positions]
        is_new_node = np.append(
            True, (nodes[1:] != nodes[:-1]) | (labels[1:] != labels[:-1])
        )
        parents = nodes[is_new_node]
        nodes = np.cumsum(is_new_node) - 1
        frontier = frontier.take(parents).extended(pieces, labels[is_new_node])

        last_ids = frontier.lasts[:, -1]
        node_counts = counts[parents, -pieces.lengths[last_ids]] + np.where(
            last_ids == pieces.unknown, widths[positions[is_new_node]], 1
        )
        counts = np.column_stack([counts[parents, -pieces.longest :], node_counts])

        has_next = positions + 1 < chars.offsets[active_words + 1]
        terminal_counts[active_words[~has_next]] = node_counts[nodes[~has_next]]
        active_words = active_words[has_next]
        nodes = nodes[has_next]
        positions = positions[has_next] + 1
    return terminal_counts

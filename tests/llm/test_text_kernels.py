"""Test the vectorized text kernels on any mix of short, empty and null texts that a task could receive."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from staymatch.llm.kernels.anchors import AnchorFinder
from staymatch.llm.kernels.simhash import ItemIndex, SimilarityOptions
from staymatch.llm.kernels.statistics import text_statistics
from staymatch.llm.kernels.text import (
    Ragged,
    gram_hashes,
    hash_lines,
    shingle_sets,
    winnow,
    hash_words,
)

FRAGMENTS = [
    "a",
    "A",
    "b",
    " ",
    " ",
    "\n",
    "\r",
    "\0",
    "é",
    ".",
    "long-enough-word",
    "a\nb\n",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=5,
)


def any_texts(test):
    with_edge_cases = example(texts=[None])(
        example(texts=["", ""])(example(texts=["\n"])(test))
    )
    return settings(max_examples=200, deadline=None, database=None)(
        given(texts=TEXTS)(with_edge_cases)
    )


def make_text_block(texts):
    """Return the texts as a Ragged block built from an Arrow slice with a nonzero offset, and as raw bytes."""
    column = pa.array(["before", *texts, "after"], pa.string())[1:-1]
    return Ragged.of_texts(column), [(text or "").encode() for text in texts]


def assert_hashes_match(hashes, expected):
    flattened = sum(expected, [])
    assert hashes.sizes.tolist() == list(map(len, expected))
    assert (
        len(set(zip(hashes.values, flattened)))
        == len(set(flattened))
        == len(set(hashes.values))
    )


@any_texts
def test_words_lines_and_shingles_match_reference(texts):
    block, encoded = make_text_block(texts)
    words = [text.lower().split() for text in encoded]
    assert_hashes_match(hash_words(block).hashes, words)
    assert_hashes_match(
        hash_lines(block).hashes,
        [[*filter(None, re.split(rb"\r?\n|\r\Z", text))] for text in encoded],
    )
    shingles = [
        {tuple(row[i : i + 3]) for i in range(max(len(row) - 2, 1)) if row}
        for row in words
    ]
    assert shingle_sets(hash_words(block).hashes, 3).sizes.tolist() == list(
        map(len, shingles)
    )


@any_texts
def test_statistics_are_independent_of_other_texts_in_block(texts):
    per_text_stats = [text_statistics(make_text_block([text])[0])[0] for text in texts]
    assert np.array_equal(text_statistics(make_text_block(texts)[0]), per_text_stats)


@any_texts
def test_winnowing_assigns_each_window_to_one_span(texts):
    hashes = hash_lines(make_text_block(texts)[0]).hashes
    spans = winnow(gram_hashes(hashes.values, 2), hashes.offsets, 4, 2)
    window_counts = np.bincount(spans.rows, spans.ends - spans.starts - 3, len(texts))
    assert window_counts.tolist() == np.maximum(hashes.sizes - 3, 0).tolist()


@any_texts
def test_anchor_spans_and_their_repeats_cover_every_window(texts):
    block, encoded = make_text_block(texts)
    window_counts = np.zeros(len(texts))
    for spans in AnchorFinder(6, 2).stretches(block):
        np.add.at(
            window_counts,
            spans.rows,
            np.maximum(spans.ends, spans.echo_ends) - spans.starts - 5,
        )
    assert window_counts.tolist() == [max(len(text) - 5, 0) for text in encoded]


@any_texts
def test_every_text_with_a_shingle_matches_itself(texts):
    block, encoded = make_text_block(texts)
    matches = {
        passage[:3]
        for passage in ItemIndex(block, SimilarityOptions(shingle_words=2)).search(
            block
        )
    }
    for row, text in enumerate(encoded):
        assert ((row, row, 1.0) in matches) == (
            len(re.findall(rb"[^\s.-]+", text)) >= 2
        )

"""Remove long duplicate substrings using a distributed sparse suffix array.

1. Select a content-defined anchor for every window of the target length, so identical windows get the same anchor.
   Consecutive windows that share an anchor form an anchor span.
2. Count anchors using only their hashes. Spans with a unique anchor cannot contain a duplicate and are dropped.
3. Shuffle the remaining spans by anchor. Each task sorts the suffixes at the anchors, comparing them by prefix
   hashes, and finds duplicate windows from the common prefixes of adjacent suffixes.
4. Salt hot anchors (those with too many spans) to split them into parts. Each part emits one copy of each of its
   windows, and these are reprocessed with longer anchors until no hot anchors remain.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from staymatch.functions.sql import aggregate
from staymatch.llm.corpus import Corpus, stored
from staymatch.llm.groups import drop_singleton_groups
from staymatch.llm.kernels.anchors import AnchorFinder, AnchorSpans
from staymatch.llm.kernels.suffixes import classify_windows, covered_ranges
from staymatch.llm.kernels.text import (
    Ragged,
    extract_byte_ranges,
    row_blocks,
    value_lengths,
    slice_by_size,
)
from staymatch.llm.spans import remove_spans

# A passage is all or part of a text, starting at byte ``origin``. Offsets are relative to it, except in _MATCH_SCHEMA.
_ANCHOR_SCHEMA = (
    "doc_id bigint, origin int, key bigint, start int, end int, lead int, echo_end int"
)
_ANCHOR_SPAN_SCHEMA = "doc_id bigint, origin int, key bigint, part int, crowded boolean, lead int, text binary"
_MATCH_SCHEMA = "doc_id bigint, start int, end int, text binary"

_SORT_BLOCK_BYTES = 1 << 20
# Initial anchor length as a fraction of the window, and the factor by which each pass reduces the anchor candidates.
_ANCHOR_SHARE, _NARROWING = 1 / 5, 20


def remove_repeated_substrings(
    docs: DataFrame, length: int = 400, rows_per_part: int = 1024
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that occurs more than once in the corpus.

    Text is processed as UTF-8 bytes. Duplicates are detected on the original input, and all occurrences are removed,
    within or across documents, even if they overlap. Returns ``doc_id``, the remaining bytes as ``kept`` (removal
    may split a multi-byte character), the ``n_removed`` byte count and the merged ``spans`` that were removed.
    Null text is treated as empty, and texts shorter than ``length`` are unchanged. See ``Corpus`` for how invalid
    IDs and duplicate rows are handled.

    ``rows_per_part`` roughly limits how many spans of one anchor are sorted together, and affects only performance.
    """
    if length < 1 or rows_per_part < 2:
        raise ValueError("length must be at least 1, and part_rows at least 2")
    corpus = Corpus(docs)
    passages = corpus.comparable.selectExpr("doc_id", "0 AS origin", "text")
    span_dfs = []
    n_candidates = length - int(length * _ANCHOR_SHARE)
    while True:
        anchors = stored(
            passages.mapInArrow(
                partial(_find_anchors, length=length, gram=length - n_candidates + 1),
                _ANCHOR_SCHEMA,
            )
        )
        anchor_spans = _find_shared_anchor_spans(passages, anchors, rows_per_part)
        by_anchor = anchor_spans.repartition("key", "part").sortWithinPartitions(
            "key", "part"
        )
        matches = stored(
            by_anchor.mapInArrow(
                partial(_find_repeated_spans, length=length), _MATCH_SCHEMA
            )
        )

        local_repeats = anchors.where("echo_end > 0").selectExpr(
            "doc_id", "origin + start AS start", "origin + echo_end AS end"
        )
        span_dfs += [local_repeats, matches.where("text IS NULL").drop("text")]
        passages = matches.where("text IS NOT NULL").selectExpr(
            "doc_id", "start AS origin", "text"
        )
        if passages.isEmpty():
            return remove_spans(corpus.texts, reduce(DataFrame.unionByName, span_dfs))
        n_candidates = max(n_candidates // _NARROWING, 1)


def _find_anchors(
    batches: Iterator[pa.RecordBatch], length: int, gram: int
) -> Iterator[pa.RecordBatch]:
    """Yield the offsets and anchor hash of every anchor span in each passage."""
    finder = AnchorFinder(length, gram)
    for batch, texts in row_blocks(batches):
        if span_chunks := list(finder.stretches(texts)):
            rows, *span_columns = AnchorSpans(*map(np.concatenate, zip(*span_chunks)))
            names = ["doc_id", "origin", "key", "start", "end", "lead", "echo_end"]
            yield pa.record_batch(
                [batch["doc_id"].take(rows), batch["origin"].take(rows), *span_columns],
                names,
            )


def _find_shared_anchor_spans(
    passages: DataFrame, anchors: DataFrame, rows_per_part: int
) -> DataFrame:
    """Return the bytes of each span whose anchor is not unique, with the salt (``part``) that splits hot anchors."""
    shared_anchors = drop_singleton_groups(
        anchors.drop("echo_end"), ["key"], "doc_id, origin, start"
    ).selectExpr(
        "*",
        f"int(pmod(hash(doc_id, origin, start), ceil(group_size / {rows_per_part}))) AS part",
        f"group_size > {rows_per_part} AS crowded",
    )
    agg_exprs = {"wanted": "collect_list(struct(start, end, key, part, crowded, lead))"}
    spans_by_passage = stored(
        aggregate(shared_anchors, ["doc_id", "origin"], agg_exprs)
    )
    return passages.join(spans_by_passage, ["doc_id", "origin"]).mapInArrow(
        _extract_span_bytes, _ANCHOR_SPAN_SCHEMA
    )


def _extract_span_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in row_blocks(batches):
        rows = np.repeat(np.arange(len(batch)), value_lengths(batch["wanted"]))
        spans = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
        starts = spans["start"].to_numpy()
        ends = spans["end"].to_numpy()
        offsets = texts.offsets[rows]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "origin": batch["origin"].to_numpy()[rows] + starts,
            }
            | {name: spans[name] for name in ("key", "part", "crowded", "lead")}
            | {
                "text": extract_byte_ranges(
                    texts.values, offsets + starts, offsets + ends
                )
            }
        )


def _assign_group_ids(batch: pa.RecordBatch) -> np.ndarray:
    keys = batch["key"].to_numpy()
    parts = batch["part"].to_numpy()
    return np.append(0, np.cumsum((keys[1:] != keys[:-1]) | (parts[1:] != parts[:-1])))


def _rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch a stream sorted by ``(key, part)`` into small blocks without splitting any group."""
    pending = []
    for batch in batches:
        for row_slice in slice_by_size(value_lengths(batch["text"]), _SORT_BLOCK_BYTES):
            block = pa.concat_batches([*pending, batch[row_slice]])
            last_group_start = _assign_group_ids(block).argmax()
            pending = [block[last_group_start:]]
            if last_group_start:
                yield block[:last_group_start]
    yield from pending


def _find_repeated_spans(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate spans (null ``text``) and, for hot anchors, the passages for the next pass (with ``text``)."""
    for block in _rebatch_by_group(batches):
        span_bytes = Ragged.of_texts(block["text"])
        leads = block["lead"].to_numpy().astype(np.int64)
        is_repeated, is_representative = classify_windows(
            span_bytes, leads, _assign_group_ids(block), length
        )

        rows, starts, ends = covered_ranges(is_repeated, leads, length)
        yield _build_match_batch(
            block, rows, starts, ends, pa.nulls(len(rows), pa.binary())
        )

        is_hot_anchor = block["crowded"].to_numpy(zero_copy_only=False)
        rows, starts, ends = covered_ranges(
            is_representative & is_hot_anchor[:, None], leads, length
        )
        offsets = span_bytes.offsets[rows]
        yield _build_match_batch(
            block,
            rows,
            starts,
            ends,
            extract_byte_ranges(span_bytes.values, offsets + starts, offsets + ends),
        )


def _build_match_batch(
    block: pa.RecordBatch,
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    texts: pa.Array,
) -> pa.RecordBatch:
    starts, ends = (
        (block["origin"].to_numpy()[rows] + positions).astype(np.int32)
        for positions in (starts, ends)
    )
    return pa.record_batch(
        {
            "doc_id": block["doc_id"].take(rows),
            "start": starts,
            "end": ends,
            "text": texts,
        }
    )

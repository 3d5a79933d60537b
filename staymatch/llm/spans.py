"""Remove byte ranges from document text."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from staymatch.functions.sql import aggregate
from staymatch.llm.kernels.text import (
    Ragged,
    sizes_to_offsets,
    row_blocks,
    value_lengths,
)

_SPAN_REMOVAL_SCHEMA = "doc_id bigint, kept binary, n_removed bigint, spans array<struct<start: int, end: int>>"


def remove_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the byte ranges ``(doc_id, start, end)`` from the matching ``(doc_id, text)`` rows. Ranges may overlap.

    Returns ``doc_id``, the remaining bytes as ``kept``, the ``n_removed`` byte count, and the removed ``spans``,
    merged and sorted. Offsets are zero-based UTF-8 byte positions, and end offsets are exclusive.
    """
    spans_by_doc = aggregate(
        spans, ["doc_id"], {"spans": "collect_list(struct(start, end))"}
    )
    return texts.join(spans_by_doc, "doc_id", "left").mapInArrow(
        _remove_spans_in_batches, _SPAN_REMOVAL_SCHEMA
    )


def _remove_spans_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch, texts in row_blocks(batches):
        rows, starts, ends = _merge_spans(batch["spans"], texts)
        boundaries = np.column_stack([starts, ends]) + texts.offsets[rows, None]
        segment_sizes = np.diff(boundaries.ravel(), prepend=0, append=len(texts.values))
        keep_mask = np.repeat(np.arange(len(segment_sizes)) % 2 == 0, segment_sizes)

        span_offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
        n_removed = Ragged(ends - starts, span_offsets).sums()
        remaining = Ragged(
            texts.values[keep_mask], sizes_to_offsets(texts.sizes - n_removed)
        )
        spans = Ragged(
            pa.StructArray.from_arrays([starts, ends], ["start", "end"]), span_offsets
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "kept": remaining.to_binary(),
                "n_removed": n_removed,
                "spans": spans.to_lists(),
            }
        )


def _merge_spans(
    spans: pa.Array, texts: Ragged
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans, and return the row index, start and end of each merged span."""
    rows = np.repeat(np.arange(len(spans)), value_lengths(spans))
    # Convert to global offsets, with a gap after each text so that spans never merge across documents.
    shifts = texts.offsets[rows] + rows
    starts, ends = (
        np.sort(positions.to_numpy() + shifts)
        for positions in spans.flatten().flatten()
    )
    has_gap = np.ones(len(rows) + 1, bool)
    has_gap[1:-1] = starts[1:] > ends[:-1]
    is_start, is_end = has_gap[:-1], has_gap[1:]
    return (
        rows[is_start],
        (starts - shifts)[is_start].astype(np.int32),
        (ends - shifts)[is_end].astype(np.int32),
    )

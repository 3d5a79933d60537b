"""Deduplicate runs of consecutive lines across a corpus by winnowing line hashes."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from staymatch.llm.corpus import Corpus, stored
from staymatch.llm.groups import drop_singleton_groups
from staymatch.llm.kernels.text import (
    Ragged,
    gram_hashes,
    hash_lines,
    sizes_to_offsets,
    concat_ranges,
    row_blocks,
    winnow,
)
from staymatch.llm.spans import remove_spans

_FINGERPRINT_SCHEMA = "doc_id bigint, fingerprint bigint, around array<struct<hash: bigint, start: int, end: int>>"


def remove_repeated_line_runs(
    docs: DataFrame, run_lines: int = 3, gram_lines: int = 2
) -> DataFrame:
    """Remove runs of at least ``run_lines`` lines that duplicate an earlier run, ordered by ``doc_id`` and position.

    Returns ``doc_id``, the remaining ``text``, the ``n_removed`` byte count and the removed byte ``spans``.
    Duplicates are detected on the original input, and may occur within one document or overlap an earlier
    occurrence. Line endings (LF or CRLF) are ignored in comparisons and removed with their line. Empty lines are
    also ignored, and are removed only when inside a removed run. Null text is returned as an empty string. See
    ``Corpus`` for how invalid IDs and duplicate rows are handled.

    ``gram_lines`` is the number of lines per fingerprint and affects only performance: smaller values produce
    fewer fingerprints but more false-positive matches.
    """
    if not 1 <= gram_lines <= run_lines:
        raise ValueError("gram_lines must be between 1 and run_lines")
    corpus = Corpus(docs)
    fingerprint_fn = partial(
        _compute_fingerprints, run_lines=run_lines, gram_lines=gram_lines
    )
    fingerprints = stored(
        corpus.comparable.mapInArrow(fingerprint_fn, _FINGERPRINT_SCHEMA)
    )
    matches = drop_singleton_groups(
        fingerprints, ["fingerprint"], "doc_id, around[0].start"
    )
    duplicate_spans = _find_later_occurrences(
        stored(_extend_matches(matches, run_lines))
    )
    return remove_spans(corpus.texts, duplicate_spans).selectExpr(
        "doc_id", "string(kept) AS text", "n_removed", "spans"
    )


def _compute_fingerprints(
    batches: Iterator[pa.RecordBatch], run_lines: int, gram_lines: int
) -> Iterator[pa.RecordBatch]:
    """Yield each selected fingerprint with its context in ``around``: the lines of all windows that selected it.

    A single-line window also includes the next line of the text, if there is one.
    """
    for batch, texts in row_blocks(batches):
        hashes, starts, ends = hash_lines(texts)
        ngram_hashes = gram_hashes(hashes.values, gram_lines)
        spans = winnow(ngram_hashes, hashes.offsets, run_lines, gram_lines)
        remaining_lines = hashes.offsets[spans.rows + 1] - spans.starts
        sizes = np.maximum(spans.ends - spans.starts, np.minimum(remaining_lines, 2))
        line_idx, text_offsets = concat_ranges(spans.starts, sizes), np.repeat(
            texts.offsets[spans.rows], sizes
        )
        fields = [
            hashes.values[line_idx].view(np.int64),
            *(
                (pos[line_idx] - text_offsets).astype(np.int32)
                for pos in (starts, ends)
            ),
        ]
        context_lines = Ragged(
            pa.StructArray.from_arrays(fields, ["hash", "start", "end"]),
            sizes_to_offsets(sizes),
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(spans.rows),
                "fingerprint": ngram_hashes[spans.anchors].view(np.int64),
                "around": context_lines.to_lists(),
            }
        )


def _extend_matches(matches: DataFrame, run_lines: int) -> DataFrame:
    """Expand each matched fingerprint into every run of ``run_lines`` lines within its context.

    Longer duplicates appear as overlapping runs, which are merged on removal. Single-line runs cannot overlap, so
    they are also expanded to two-line runs to cover the empty lines inside a longer duplicate.
    """
    lengths_expr = f"sequence({run_lines}, least({max(run_lines, 2)}, size(around)))"
    with_lengths = matches.selectExpr(
        "doc_id", "around", f"explode({lengths_expr}) AS n_lines"
    )
    with_offsets = with_lengths.selectExpr(
        "*", "explode(sequence(0, size(around) - n_lines)) AS top"
    )
    return with_offsets.selectExpr(
        "doc_id",
        "slice(around.hash, top + 1, n_lines) AS run",
        "around[top].start AS start",
        "around[top + n_lines - 1].end AS end",
    )


def _find_later_occurrences(runs: DataFrame) -> DataFrame:
    """Return all but the first occurrence of each run. Joining only to the first avoids a quadratic self-join."""
    with_earliest = drop_singleton_groups(
        runs, ["run"], "doc_id, start", earliest="min(struct(doc_id, start))"
    )
    return with_earliest.where("struct(doc_id, start) != earliest").select(
        "doc_id", "start", "end"
    )

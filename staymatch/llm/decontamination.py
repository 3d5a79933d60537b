"""Benchmark contamination detection, to keep evaluation data from leaking into the training set."""

from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from staymatch.cluster import broadcast_limit
from staymatch.functions.sql import aggregate
from staymatch.llm.corpus import select_id_and_text, stored
from staymatch.llm.kernels.simhash import ItemIndex, Passage, SimilarityOptions
from staymatch.llm.kernels.text import Ragged, row_blocks

_PASSAGE_SCHEMA = "doc_id bigint, text_hash bigint, item_id bigint, similarity double, start bigint, end bigint"
# Upper estimate of the index size per benchmark item, in bytes.
_INDEX_BYTES = "8 * octet_length(text) + 512"


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    options: SimilarityOptions = SimilarityOptions(),
) -> DataFrame:
    """Find passages in ``docs`` that match an item in ``benchmark``, which has an integer ``item_id`` and a ``text``.

    Returns one row per matching document and item: ``doc_id``, ``text_hash`` (to distinguish texts sharing an id),
    ``item_id``, and the ``similarity`` and ``start``/``end`` byte offsets of the best window. Null or empty texts
    and items shorter than one shingle never match. Items with identical text all match; duplicate rows count once.

    The benchmark is split into chunks that fit the broadcast limit, and the corpus is scanned once per chunk
    without a shuffle.
    """
    spark = docs.sparkSession
    items = (
        benchmark.selectExpr("bigint(item_id) AS item_id", "text")
        .where("text IS NOT NULL")
        .distinct()
    )
    num_chunks = (
        items.selectExpr(f"sum({_INDEX_BYTES})").first()[0] or 0
    ) // broadcast_limit(spark) + 1
    texts = select_id_and_text(docs).selectExpr("*", "xxhash64(text) AS text_hash")
    matches = []
    for chunk_id in range(num_chunks):
        chunk = items.where(
            f"pmod(xxhash64(item_id, text), {num_chunks}) = {chunk_id}"
        ).toArrow()
        item_ids, item_texts = (column.combine_chunks() for column in chunk.columns)
        broadcast_index = spark.sparkContext.broadcast(
            (item_ids, ItemIndex(Ragged.of_texts(item_texts), options))
        )
        matches.append(
            stored(
                texts.mapInArrow(
                    partial(_search, shared=broadcast_index), _PASSAGE_SCHEMA
                )
            )
        )
        broadcast_index.destroy()
    return reduce(DataFrame.unionByName, matches).distinct()


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    options: SimilarityOptions = SimilarityOptions(),
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag, ``n_items`` and the matching ``passages`` for each row of ``docs``.

    See ``find_passages`` for the matching rules. ``passages`` is empty for uncontaminated documents.
    """
    agg_exprs = {
        "passages": "array_sort(collect_list(struct(item_id, similarity, start, end)))"
    }
    matches = aggregate(
        find_passages(docs, benchmark, options), ["doc_id", "text_hash"], agg_exprs
    )
    keys = select_id_and_text(docs).selectExpr(
        "doc_id", "struct(doc_id, xxhash64(text) AS text_hash) AS key"
    )
    return keys.join(
        matches.selectExpr("struct(doc_id, text_hash) AS key", "passages"),
        "key",
        "left",
    ).selectExpr(
        "doc_id",
        "passages IS NOT NULL AS contaminated",
        "coalesce(array_size(passages), 0) AS n_items",
        "coalesce(passages, array()) AS passages",
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    options: SimilarityOptions = SimilarityOptions(),
) -> DataFrame:
    """Return the full rows of ``docs`` with no ``find_passages`` match, checking each row by its own text."""
    matches = find_passages(docs, benchmark, options).selectExpr(
        "xxhash64(doc_id) AS id_hash", "text_hash"
    )
    join_condition = "xxhash64(bigint(docs.doc_id)) = found.id_hash AND xxhash64(docs.text) = found.text_hash"
    return docs.alias("docs").join(
        matches.alias("found"), expr(join_condition), "left_anti"
    )


def _search(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    item_ids, index = shared.value
    for batch, texts in row_blocks(batches):
        if passages := index.search(texts):
            row_idx, item_idx, *fields = map(pa.array, zip(*passages))
            columns = [
                batch["doc_id"].take(row_idx),
                batch["text_hash"].take(row_idx),
                item_ids.take(item_idx),
                *fields,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "text_hash", "item_id", *Passage._fields[2:]]
            )

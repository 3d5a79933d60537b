"""Exact top-k retrieval by dot product, over all items or within item groups.

Query-item pairs are never materialized as rows: tasks multiply matrix blocks and emit only each query's top k items.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, xxhash64
from pyspark.sql.pandas.types import to_arrow_type

from staymatch.cluster import ScratchFolder, broadcast_limit, task_count
from staymatch.functions.sql import aggregate, to_ddl, alias_expressions, quoted
from staymatch.kernels.top_k import (
    BLOCK_ARRAYS,
    ItemBlock,
    find_top_k,
    find_top_k_streaming,
)
from staymatch.sources.files import resolve_arrow_path

# A block stores each element in both single and double precision.
_BYTES_PER_ELEMENT = 12
_ROW_OVERHEAD_BYTES = 32
# Target less than a full shard per task, so that uneven partitions rarely overflow into a second shard.
_SHARD_FILL_FACTOR = 0.8
# A task loads only one block of a shard at a time.
_BLOCKS_PER_SHARD = 6
# Each block is one row with its own plain-encoded pages, so reading it takes one copy and touches no other block.
_SHARD_WRITE_OPTIONS = {
    "maxRecordsPerFile": _BLOCKS_PER_SHARD,
    "compression": "none",
    "parquet.enable.dictionary": False,
    "parquet.column.statistics.enabled": False,
    "parquet.page.row.count.limit": 1,
    "parquet.page.size.row.check.min": 1,
}
_READ_AHEAD_BYTES = 1 << 20
# Large enough to amortize the shard reads, and small enough to fit in one Arrow batch.
_QUERIES_PER_TASK = 8192
# Scoring up to this many items costs no more than returning the results, so the queries keep their input partitioning.
_SMALL_ITEM_COUNT = 8192
# One task scores this many pairs in seconds, so repartitioning is not worth the shuffle.
_SMALL_PAIR_COUNT = 1 << 31


class ItemIndex:
    """A reusable index of item vectors for top-k search.

    Items are broadcast if they fit the session's broadcast limit. Otherwise they are written once to the shared
    folder, in shards of about that size with a search-ready layout. Each task streams the shards block by block,
    keeping a running top k for its queries. In both cases, large searches are repartitioned to a few thousand queries
    per task regardless of their input splits, so task size grows only with the item count. Neither side is replicated
    in a shuffle.

    Grouped items and their queries are both sorted by group, so a task reads only the shards that its queries need.
    A hot group spans several shards, and its queries span several tasks.

    IDs must be non-null, groups must be integers, and all vectors must be finite and have the same dimension.
    """

    def __init__(
        self,
        items: DataFrame,
        item_id: str,
        k: int = 100,
        vector: str = "vector",
        group: str | None = None,
        shape: tuple[int, int] | None = None,
    ):
        """Build the index. ``items`` is scanned twice unless ``shape`` provides its row count and vector dimension."""
        self._spark = items.sparkSession
        self._k = k
        self._grouped = group is not None
        self._id_type = items.schema[item_id].dataType
        columns = {
            "id": quoted(item_id),
            "vector": quoted(vector),
            "group": quoted(group) if group else "0",
        }
        items = items.selectExpr(*alias_expressions(columns)).where("group IS NOT NULL")
        count, dim = (
            shape
            or items.selectExpr("count(*)", "coalesce(max(size(vector)), 0)").collect()[
                0
            ]
        )
        rows_per_shard = max(
            1,
            broadcast_limit(self._spark)
            // (_BYTES_PER_ELEMENT * dim + _ROW_OVERHEAD_BYTES),
        )
        self._count = count
        self._broadcast = None
        self._folder = None
        self._shards = []
        if count > rows_per_shard:
            self._store(
                items,
                math.ceil(count / (_SHARD_FILL_FACTOR * rows_per_shard)),
                math.ceil(rows_per_shard / _BLOCKS_PER_SHARD),
            )
        elif count:
            self._broadcast = self._spark.sparkContext.broadcast(
                tuple(ItemBlock.of(items.toArrow(), k))
            )

    def search(
        self,
        queries: DataFrame,
        vector: str = "vector",
        groups: str = "array(0)",
        count: int | None = None,
    ) -> DataFrame:
        """Add ``ids`` and ``scores`` for each query's top k items, ordered by descending score, then ascending ID.

        For grouped items, the SQL expression ``groups`` lists the groups to search, with the primary group first.
        If the index is large or sharded, ``queries`` is counted first unless ``count`` provides its row count.
        """
        broadcast_block = self._broadcast
        shards = self._shards
        k = self._k
        id_type = to_arrow_type(self._id_type)

        def top_k(vectors: pa.Array, query_groups: pa.Array) -> pa.Array:
            if broadcast_block is not None:
                return find_top_k(
                    ItemBlock(*broadcast_block.value), vectors, query_groups, k
                )
            return find_top_k_streaming(
                _read_shard_blocks(shards, query_groups),
                vectors,
                query_groups,
                k,
                id_type,
            )

        if (shards or self._count > _SMALL_ITEM_COUNT) and not queries.isStreaming:
            queries = self._dealt(
                queries, vector, groups, queries.count() if count is None else count
            )
        result_fields = {
            "ids": f"array<{self._id_type.simpleString()}>",
            "scores": "array<double>",
        }
        top_k_col = arrow_udf(top_k, to_ddl(result_fields))(
            expr(quoted(vector)), expr(groups)
        )
        return queries.withColumn("_best", top_k_col).selectExpr(
            "* EXCEPT (_best)", "_best.*"
        )

    def release(self) -> None:
        """Release the broadcast variable or shard files. Search results must be materialized first."""
        if self._broadcast is not None:
            self._broadcast.destroy()
        if self._folder is not None:
            self._folder.release()

    def _dealt(
        self, queries: DataFrame, vector: str, groups: str, count: int
    ) -> DataFrame:
        if not self._shards and count * self._count <= _SMALL_PAIR_COUNT:
            return queries
        num_partitions = task_count(self._spark, count, _QUERIES_PER_TASK)
        if not (self._grouped and self._shards):
            return queries.repartition(num_partitions)
        partition_keys = expr(f"get({groups}, 0)"), xxhash64(quoted(vector))
        return queries.repartitionByRange(
            num_partitions, *partition_keys
        ).sortWithinPartitions(partition_keys[0])

    def _store(
        self, items: DataFrame, num_partitions: int, rows_per_block: int
    ) -> None:
        """Write the shards and record the file path and group range of each."""
        self._folder = ScratchFolder(self._spark)
        partitioned = (
            items.repartitionByRange(num_partitions, "group", "id")
            if self._grouped
            else items.repartition(num_partitions)
        )
        columns = {
            "ids": f"array<{self._id_type.simpleString()}>",
            "groups": "array<bigint>",
            "scale": "double",
        }
        schema = to_ddl(columns | dict.fromkeys(BLOCK_ARRAYS, "binary"))
        blocks = partitioned.sortWithinPartitions("group").mapInArrow(
            partial(_build_item_blocks, rows=rows_per_block, k=self._k), schema
        )
        blocks.write.options(**_SHARD_WRITE_OPTIONS).parquet(self._folder.path)
        shard_groups = (
            self._spark.read.schema(schema)
            .parquet(self._folder.path)
            .selectExpr("_metadata.file_path", "groups")
        )
        group_ranges = aggregate(
            shard_groups,
            ["file_path"],
            {"first": "min(array_min(groups))", "last": "max(array_max(groups))"},
        )
        self._shards = [tuple(shard) for shard in group_ranges.collect()]


def _build_item_blocks(
    batches: Iterator[pa.RecordBatch], rows: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch a stream of items into serialized blocks of up to ``rows`` items."""
    buffered_batches = []
    for batch in batches:
        items = pa.Table.from_batches([*buffered_batches, batch])
        while len(items) >= rows:
            yield ItemBlock.of(items[:rows], k).to_row()
            items = items[rows:]
        buffered_batches = items.to_batches() if len(items) else []
    if buffered_batches:
        yield ItemBlock.of(pa.Table.from_batches(buffered_batches), k).to_row()


def _read_shard_blocks(
    shards: Sequence[tuple], query_groups: pa.Array
) -> Iterator[ItemBlock]:
    """Yield the blocks of each shard whose group range includes any of ``query_groups``."""
    group_ids = query_groups.flatten().drop_null().unique().to_numpy()
    for uri, min_group, max_group in shards:
        if ((min_group <= group_ids) & (group_ids <= max_group)).any():
            filesystem, path = resolve_arrow_path(uri)
            with filesystem.open_input_file(path) as file:
                shard = pq.ParquetFile(
                    file, buffer_size=_READ_AHEAD_BYTES, pre_buffer=False
                )
                yield from map(
                    ItemBlock.from_row, shard.iter_batches(1, use_threads=False)
                )


def explode_ranked_results(
    results: DataFrame, keep_cols: Sequence[str], item_id: str
) -> DataFrame:
    """Explode search results into rows of ``keep_cols``, a 1-based ``rank``, ``item_id`` and ``score``."""
    quoted_cols = [quoted(name) for name in keep_cols]
    hits = results.selectExpr(
        *quoted_cols, "posexplode(arrays_zip(ids, scores)) AS (_place, _hit)"
    )
    return hits.selectExpr(
        *quoted_cols,
        "_place + 1 AS rank",
        f"_hit.ids AS {quoted(item_id)}",
        "_hit.scores AS score",
    )


def find_nearest_neighbours(
    items: DataFrame, item_id: str, neighbour_id: str, k: int, vector: str = "vector"
) -> DataFrame:
    """Return each item's ``k`` highest-scoring neighbours as ranked rows, excluding the item itself."""
    results = ItemIndex(items, item_id, k + 1, vector).search(items, vector)
    self_rank_expr = (
        f"coalesce(nullif(array_position(ids, {quoted(item_id)}), 0), {k + 1}) AS _own"
    )
    return (
        explode_ranked_results(
            results.selectExpr("*", self_rank_expr), [item_id, "_own"], neighbour_id
        )
        .where("rank <> _own")
        .selectExpr(
            quoted(item_id),
            "IF(rank > _own, rank - 1, rank) AS rank",
            quoted(neighbour_id),
            "score",
        )
    )

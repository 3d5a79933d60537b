"""Assign and process mini-batches, represented as rows that share a ``batch_id``."""

import math
import random
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from staymatch.cluster import task_count
from staymatch.functions.sql import stack_records
from staymatch.operators.ordering import with_ordinal
from staymatch.schema import BATCH_SIZE

_FEISTEL_ROUNDS = 5
_BATCHES_PER_TASK = 64


def assign_batches(
    rows: DataFrame,
    order_by: Sequence[str],
    size: int = BATCH_SIZE,
    per: str | None = None,
) -> DataFrame:
    """Add ``ordinal`` and ``batch_id``, splitting the sorted rows into batches of ``size``; the last may be smaller."""
    return with_ordinal(rows, order_by, per=per).selectExpr(
        "*", f"ordinal DIV {size} AS batch_id"
    )


def permute_ordinal(ordinal: str, row_count: int, seed: int, epoch: int) -> str:
    """Build SQL mapping an ordinal in ``[0, row_count)`` to its position in an epoch's pseudo-random permutation.

    Uses a Feistel network over a rectangular grid of positions (Black and Rogaway, 2002), with a rotation after
    each round to mix in the few positions outside the grid. Each row's position is computed independently,
    so a new epoch needs neither a sort nor a count.
    """
    rng = random.Random(f"{seed}/{epoch}")
    row_count = max(row_count, 1)
    height = math.isqrt(row_count)
    width = row_count // height
    round_keys = ", ".join(f"{rng.getrandbits(62)}L" for _ in range(_FEISTEL_ROUNDS))
    grid_column = f"(place % {width})"
    feistel_expr = f"{grid_column} * {height} + pmod(place DIV {width} + hash(key, {grid_column}), {height})"
    round_expr = (
        f"(IF(place < {height * width}, {feistel_expr}, place) + key) % {row_count}"
    )
    return f"aggregate(array({round_keys}), {ordinal}, (place, key) -> {round_expr})"


def assign_shuffled_batches(
    rows: DataFrame, epochs: int, size: int = BATCH_SIZE, seed: int = 0
) -> DataFrame:
    """Repeat each row once per ``epoch`` (1-based), with its shuffled ``ordinal`` and ``batch_id`` for that epoch.

    The result is deterministic for the given rows and seed, regardless of input order or partitioning.
    """
    numbered_df = with_ordinal(rows, rows.columns, "_sorted")
    row_count = numbered_df.count()
    permutations_expr = stack_records(
        {
            "epoch": str(epoch),
            "ordinal": permute_ordinal("_sorted", row_count, seed, epoch),
        }
        for epoch in range(1, epochs + 1)
    )
    shuffled_df = numbered_df.selectExpr(permutations_expr, "* EXCEPT (_sorted)")
    return shuffled_df.selectExpr(
        "epoch",
        "ordinal",
        f"ordinal DIV {size} AS batch_id",
        "* EXCEPT (epoch, ordinal)",
    )


def map_batches(
    rows: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str, num_batches: int
) -> DataFrame:
    """Apply ``func`` to each batch, distributing the ``num_batches`` batches evenly across partitions."""
    num_partitions = task_count(rows.sparkSession, num_batches, _BATCHES_PER_TASK)
    partitioned_df = rows.selectExpr(
        "*", f"int(batch_id % {num_partitions}) AS _task"
    ).repartitionById(num_partitions, "_task")
    return partitioned_df.groupBy("_task", "batch_id").applyInArrow(func, schema)


def batch_count(rows: DataFrame) -> int:
    """Return the number of batches in a batched DataFrame."""
    return rows.selectExpr("coalesce(max(batch_id) + 1, 0)").first()[0]

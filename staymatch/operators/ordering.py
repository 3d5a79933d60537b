"""Row numbering and ranking that avoid processing a whole table, or one large group, in a single task."""

from collections import Counter
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, desc, expr

from staymatch.cluster import group_limit, materialize
from staymatch.functions.sql import aggregate, literal, quoted, with_columns

# monotonically_increasing_id stores the row number in this many low bits, with the partition id above them.
_ROW_BITS = 33
_NUM_HASH_BUCKETS = 1 << 14


def top_k_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    k: int = 1,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the top ``k`` rows per group by the SQL sort keys ``order_by``, numbered in ``rank_col`` if given.

    Spark also applies the limit before the shuffle, so a skewed group sends only ``k`` rows from each task.
    """
    row_number_col = rank_col or "_rank"
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(map(quoted, group_cols))} ORDER BY {', '.join(order_by)})"
    top_k_df = rows.selectExpr(
        "*", f"{row_number_expr} AS {quoted(row_number_col)}"
    ).where(f"{quoted(row_number_col)} <= {k}")
    return top_k_df if rank_col else top_k_df.drop(row_number_col)


def top_k_rows(
    rows: DataFrame, order_by: Sequence[str], k: int, rank_col: str
) -> DataFrame:
    """Return the first ``k`` rows by the ascending SQL expressions ``order_by``, numbered from 1 in ``rank_col``."""
    row_number_expr = (
        f"row_number() OVER (ORDER BY {', '.join(order_by)}) AS {quoted(rank_col)}"
    )
    return rows.orderBy(*map(expr, order_by)).limit(k).selectExpr(row_number_expr, "*")


def with_ordinal(
    rows: DataFrame,
    order_by: Sequence[str | Column],
    output_col: str = "ordinal",
    per: str | None = None,
    add_columns: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add consecutive row numbers starting at 0. Column names in ``order_by`` sort ascending, with nulls last.

    Rows are range partitioned, sorted and materialized; a row's ordinal is its position in its partition plus
    the sizes of the preceding partitions. Ties are broken by source partition id, so that duplicates do not
    skew a single partition. ``rows`` is read twice, once to sample the range boundaries.

    ``per`` restarts the numbering for each value of a low-cardinality string column, such as a feature name.
    ``add_columns`` runs on the sorted rows before materialization, so its columns are computed once and never shuffled.
    """
    group_cols = [per] if per else []
    sort_keys = [
        asc_nulls_last(key) if isinstance(key, str) else key
        for key in [*group_cols, *order_by]
    ]
    sorted_df = rows.selectExpr("*", "spark_partition_id() AS _source").orderBy(
        *sort_keys, "_source"
    )
    positions_df = sorted_df.selectExpr(
        "* EXCEPT (_source)", "monotonically_increasing_id() AS _position"
    )
    materialized_df = materialize(
        add_columns(positions_df) if add_columns else positions_df
    )

    partition_id_expr = f"int(shiftright(_position, {_ROW_BITS}))"
    partition_sizes = Counter()
    group_sizes = Counter()
    for row in (
        materialized_df.groupBy(expr(f"{partition_id_expr} AS _range"), *group_cols)
        .count()
        .collect()
    ):
        partition_sizes[row["_range"]] += row["count"]
        if per:
            group_sizes[row[per]] += row["count"]

    partition_offsets = accumulate(
        (partition_sizes[index] for index in range(max(partition_sizes, default=0))),
        initial=0,
    )
    ordinal_expr = f"array({', '.join(f'{offset}L' for offset in partition_offsets)})[{partition_id_expr}] + (_position & {2**_ROW_BITS - 1})"
    if group_sizes:
        group_keys = sorted(group_sizes)
        group_offsets = zip(
            group_keys, accumulate(map(group_sizes.get, group_keys), initial=0)
        )
        ordinal_expr += f" - map({', '.join(f'{literal(group_key)}, {group_offset}L' for group_key, group_offset in group_offsets)})[{quoted(per)}]"
    return materialized_df.selectExpr(
        "* EXCEPT (_position)", f"{ordinal_expr} AS {quoted(output_col)}"
    )


def with_rank(
    rows: DataFrame,
    group_cols: Sequence[str],
    score_col: str,
    rank_col: str,
    tolerance: float = 0.0,
) -> DataFrame:
    """Add ``rank_col``: 1 plus the number of rows in the group whose score is higher by more than ``tolerance``.

    Groups within the session's row limit use a window function. Larger groups are ranked across tasks.
    Scores must be finite; null group keys are treated as equal.
    """
    keyed_df = materialize(rows).selectExpr(
        "*", f"struct({', '.join(map(quoted, group_cols))}) AS _group"
    )
    large_groups_df = _find_large_groups(keyed_df)
    if large_groups_df is None:
        return _window_rank(keyed_df, group_cols, score_col, rank_col, tolerance).drop(
            "_group"
        )
    window_ranked_df = _window_rank(
        keyed_df.join(large_groups_df, "_group", "left_anti"),
        group_cols,
        score_col,
        rank_col,
        tolerance,
    )
    range_ranked_df = _range_rank(
        keyed_df.join(large_groups_df, "_group", "left_semi"),
        score_col,
        rank_col,
        tolerance,
    )
    return window_ranked_df.unionByName(range_ranked_df).drop("_group")


def _find_large_groups(keyed_df: DataFrame) -> DataFrame | None:
    """Return the materialized ``_group`` keys that exceed the session's row limit, or None if there are none.

    Rows are first counted by hash bucket, which keeps the shuffle minimal however they are partitioned.
    """
    exceeds_limit = f"count > {group_limit(keyed_df.sparkSession)}"
    if (
        keyed_df.groupBy(expr(f"pmod(xxhash64(_group), {_NUM_HASH_BUCKETS})"))
        .count()
        .where(exceeds_limit)
        .isEmpty()
    ):
        return None
    large_groups_df = materialize(
        keyed_df.groupBy("_group").count().where(exceeds_limit).select("_group")
    )
    return None if large_groups_df.isEmpty() else large_groups_df


def _window_rank(
    rows: DataFrame,
    group_cols: Sequence[str],
    score_col: str,
    rank_col: str,
    tolerance: float,
) -> DataFrame:
    window_spec = f"PARTITION BY {', '.join(map(quoted, group_cols))} ORDER BY {quoted(score_col)}"
    group_size_expr = f"count(*) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    cumulative_count_expr = f"count(*) OVER ({window_spec} RANGE BETWEEN UNBOUNDED PRECEDING AND {tolerance!r}D FOLLOWING)"
    return with_columns(
        rows, {rank_col: f"1 + {group_size_expr} - {cumulative_count_expr}"}
    )


def _range_rank(
    rows: DataFrame, score_col: str, rank_col: str, tolerance: float
) -> DataFrame:
    """Rank by sorting the rows, at score plus tolerance, together with marker rows at the original scores.

    A row's ordinal in the union minus its ordinal among the original rows is the number of markers before it.
    """
    numbered_df = with_ordinal(rows, ["_group", desc(score_col)], "_own")
    shifted_df = numbered_df.selectExpr(
        "*", f"{quoted(score_col)} + {tolerance!r}D AS _level"
    )
    markers_df = numbered_df.selectExpr(
        "_group", f"double({quoted(score_col)}) AS _level"
    )
    union_df = shifted_df.unionByName(markers_df, allowMissingColumns=True)
    merged_df = with_ordinal(
        union_df, ["_group", desc("_level"), "_own"], "_merged"
    ).where("_own IS NOT NULL")
    group_offsets_df = materialize(
        aggregate(numbered_df, ["_group"], {"_start": "min(_own)"})
    )
    return merged_df.join(group_offsets_df, "_group").selectExpr(
        *map(quoted, rows.columns), f"1 + _merged - _own - _start AS {quoted(rank_col)}"
    )

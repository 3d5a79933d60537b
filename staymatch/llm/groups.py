"""Skew-resistant helpers for joining group aggregates back to their rows."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from staymatch.functions.sql import aggregate

# One salt per bit of a bigint mask. Adaptive query execution splits partitions that are still too large.
_NUM_SALTS = 64


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    agg_exprs: Mapping[str, str],
    salt_by: str,
    transform_groups: Callable[[DataFrame], DataFrame] = lambda groups: groups,
) -> DataFrame:
    """Add the SQL aggregates ``agg_exprs`` of each group to its rows. Keys must be non-null; ``rows`` is read twice.

    Rows are partially aggregated before the shuffle. For the join back, rows are salted by the SQL expressions
    ``salt_by``, and each group's aggregates are replicated only to the salts its rows use. ``transform_groups``
    receives one row per group and may add columns or filter out groups, which also drops their rows.
    """
    salted = rows.selectExpr(
        "*", f"int(pmod(xxhash64({salt_by}), {_NUM_SALTS})) AS _salt"
    )
    groups = transform_groups(
        aggregate(salted, keys, {**agg_exprs, "_salts": "bit_or(shiftleft(1L, _salt))"})
    )
    replicated = groups.selectExpr(
        "*", f"explode(sequence(0, {_NUM_SALTS - 1})) AS _salt"
    ).where("getbit(_salts, _salt) = 1")
    return salted.join(replicated.drop("_salts"), [*keys, "_salt"]).drop("_salt")


def drop_singleton_groups(
    rows: DataFrame, keys: Sequence[str], salt_by: str, **agg_exprs: str
) -> DataFrame:
    """Drop single-row groups, and add ``group_size`` and any extra ``agg_exprs`` to the remaining rows."""
    agg_exprs = {"group_size": "count(*)", **agg_exprs}
    return with_group_totals(
        rows, keys, agg_exprs, salt_by, lambda groups: groups.where("group_size > 1")
    )

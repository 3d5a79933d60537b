"""Helpers for SQL quoting and for projections and aggregations defined as ``{column: SQL expression}``."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote a Python string as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_in(expression: str, values: Iterable[str]) -> str:
    """Build a predicate that checks whether ``expression`` equals any of ``values``."""
    in_list = ", ".join(map(literal, sorted(values)))
    return f"({expression} IN ({in_list}))" if in_list else "false"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a ``{column: type}`` mapping to a DDL schema string."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in columns.items()
    )


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Alias each expression with its column name."""
    return [
        f"{expression} AS {quoted(name)}" for name, expression in expressions.items()
    ]


def with_columns(rows: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns in one projection."""
    return rows.selectExpr(
        *alias_expressions(
            {name: quoted(name) for name in rows.columns} | dict(expressions)
        )
    )


def aggregate(
    rows: DataFrame, group_cols: Iterable[str], expressions: Mapping[str, str]
) -> DataFrame:
    """Group by ``group_cols`` and compute the named aggregates."""
    return rows.groupBy(*group_cols).agg(*map(expr, alias_expressions(expressions)))


def _struct_array(records: Iterable[Mapping[str, str]]) -> str:
    return (
        "array("
        + ", ".join(
            f"struct({', '.join(alias_expressions(record))})" for record in records
        )
        + ")"
    )


def stack_records(records: Iterable[Mapping[str, str]]) -> str:
    """Build a generator expression that expands each input row into one row per entry in ``records``."""
    return f"inline({_struct_array(records)})"


def summarize(
    rows: DataFrame, group_cols: Sequence[str], records: Iterable[Mapping[str, str]]
) -> DataFrame:
    """Aggregate in a single pass, returning one row per group and entry in ``records``."""
    return aggregate(rows, group_cols, {"_records": _struct_array(records)}).selectExpr(
        *map(quoted, group_cols), "inline(_records)"
    )


def union_with_label(label_col: str, **dfs: DataFrame) -> DataFrame:
    """Union ``dfs`` by column name, prepending a ``label_col`` column with the name of each row's source."""
    labelled_dfs = (
        df.selectExpr(f"{literal(name)} AS {quoted(label_col)}", "*")
        for name, df in dfs.items()
    )
    return reduce(lambda acc, df: acc.unionByName(df), labelled_dfs)

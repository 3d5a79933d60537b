"""TSV readers: trusted exports are read by column name, and raw input files are parsed line by line."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from staymatch.cluster import materialize
from staymatch.functions.parsing import parse_number_lenient, split_once, parse_strict
from staymatch.functions.sql import aggregate, literal, alias_expressions, quoted
from staymatch.schema import SEARCH_LOG_SCHEMA
from staymatch.sources.tables import store_table

# Candidate types for schema inference, in order of preference, each mapped to the types its values may parse as.
_COMPATIBLE_TYPES = {
    "int": ("int",),
    "bigint": ("bigint",),
    "double": ("double",),
    "date": ("date",),
    "timestamp": ("date", "timestamp_ntz"),
}


def read_tsv(
    spark: SparkSession, path: str, columns: Mapping[str, str] | None = None, **options
) -> DataFrame:
    """Read TSV files with a header. ``options`` are passed to Spark's CSV reader; quoting is off unless ``quote`` is set.

    The declared ``columns`` are selected by name, regardless of order or case, and values that cannot be cast
    become null. Without ``columns``, Spark infers the schema in an extra pass.
    """
    options.setdefault("quote", "")
    df = spark.read.csv(
        path,
        sep="\t",
        header=True,
        enforceSchema=False,
        inferSchema=columns is None,
        **options,
    )
    if columns is None:
        return df
    cast_exprs = {
        name: (
            parse_number_lenient(quoted(name), dtype)
            if dtype in ("int", "bigint")
            else f"try_cast({quoted(name)} AS {dtype})"
        )
        for name, dtype in columns.items()
    }
    return df.selectExpr(*alias_expressions(cast_exprs))


def read_lines(
    spark: SparkSession, path: str, file_name: str = "_metadata.file_name"
) -> DataFrame:
    """Read each line of the files under ``path`` as ``line_text``, labelled by the SQL expression ``file_name``."""
    return spark.read.text(path).selectExpr(
        f"{file_name} AS file_name", "value AS line_text"
    )


def parse_lines(
    lines: DataFrame,
    columns: Mapping[str, str] = SEARCH_LOG_SCHEMA,
    required_column: str = "search_id",
) -> DataFrame:
    """Parse each line into typed ``columns`` and add a ``malformed`` flag, dropping empty lines and headers.

    A line is malformed if it has the wrong number of fields, an unparseable field or a null ``required_column``.
    Its parseable fields are still populated.
    """
    field_exprs = {
        name: f"get(_cells, {position})" for position, name in enumerate(columns)
    }
    parse_failures = [
        f"({quoted(name)} IS NULL AND {field_exprs[name]} <> '')"
        for name in columns
        if columns[name] != "string"
    ]
    malformed_sql = " OR ".join(
        [
            f"size(_cells) <> {len(columns)}",
            f"{quoted(required_column)} IS NULL",
            *parse_failures,
        ]
    )
    header = literal("\t".join(columns))
    return (
        lines.where(f"line_text NOT IN ('', {header})")
        .selectExpr("*", split_once("line_text", r"\t") + " AS _cells")
        .selectExpr(
            "*",
            *alias_expressions(
                {
                    name: parse_strict(field_exprs[name], dtype)
                    for name, dtype in columns.items()
                }
            ),
        )
        .selectExpr("* EXCEPT (_cells)", f"{malformed_sql} AS malformed")
    )


def ingest_lines(
    lines: DataFrame, path: str, columns: Mapping[str, str] = SEARCH_LOG_SCHEMA
) -> DataFrame:
    """Parse lines in a single pass, write them to a table partitioned by ``malformed``, and read it back.

    The ``malformed=false`` partition holds the typed, well-formed rows. ``malformed=true`` holds the quarantined
    rows, which also retain their raw ``line_text``.
    """
    parsed = parse_lines(lines, columns).selectExpr(
        "* EXCEPT (line_text)", "IF(malformed, line_text, NULL) AS line_text"
    )
    return store_table(parsed, path, ["malformed"])


def infer_types(lines: DataFrame) -> DataFrame:
    """For each file and column, count the non-empty values and infer the narrowest type that fits them all.

    ``lines`` must have ``file_name``, ``line_no`` and ``line_text``; the first line of each file is its header.
    """
    headers = materialize(
        aggregate(lines, ["file_name"], {"header": "min_by(line_text, line_no)"})
    )
    cells = (
        lines.join(headers, "file_name")
        .where("line_text <> header")
        .selectExpr(
            "file_name", r"posexplode(split(line_text, '\t')) AS (position, cell)"
        )
        .where("cell <> ''")
    )
    type_checks = {
        f"fits_{name}": "every("
        + " OR ".join(f"{parse_strict('cell', dtype)} IS NOT NULL" for dtype in dtypes)
        + ")"
        for name, dtypes in _COMPATIBLE_TYPES.items()
    }
    column_stats = aggregate(
        cells, ["file_name", "position"], {"filled_cells": "count(*)", **type_checks}
    )
    when_clauses = " ".join(
        f"WHEN fits_{name} THEN '{name}'" for name in _COMPATIBLE_TYPES
    )
    return (
        headers.selectExpr(
            "file_name", r"posexplode(split(header, '\t')) AS (position, column_name)"
        )
        .join(column_stats, ["file_name", "position"], "left")
        .selectExpr(
            "file_name",
            "position + 1 AS column_no",
            "column_name",
            "coalesce(filled_cells, 0) AS filled_cells",
            f"CASE {when_clauses} ELSE 'string' END AS inferred_type",
        )
    )

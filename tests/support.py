"""Test helpers for comparing Spark results with DuckDB results and with each other."""

from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from staymatch.cluster import get_shared_dir


@contextmanager
def setting(spark, name, value):
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def run_duckdb_sql(sql, data_dir):
    """Run a DuckDB query over the Parquet tables in a directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def _type_name(dtype):
    return (
        f"list<{_type_name(dtype.value_type)}>"
        if pa.types.is_list(dtype)
        else str(dtype).removeprefix("large_")
    )


def _sort_key(column):
    if pa.types.is_floating(column.type):
        return pc.round(column.cast(pa.float64()), 6)
    if pa.types.is_list(column.type) and pa.types.is_floating(column.type.value_type):
        weighted_sums = (
            np.dot(row, np.arange(1, len(row) + 1)) if row else 0.0
            for row in column.to_pylist()
        )
        return pa.array(np.round(np.fromiter(weighted_sums, float), 6))
    return (
        pa.array(map(repr, column.to_pylist()), pa.string())
        if pa.types.is_list(column.type)
        else column
    )


def _sort_table(table):
    columns = sorted(
        table.columns,
        key=lambda column: any(
            dtype in str(column.type) for dtype in ("float", "double")
        ),
    )
    keys = pa.table(
        {str(position): _sort_key(column) for position, column in enumerate(columns)}
    )
    return table.take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    )


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two DataFrames or Arrow tables have the same columns, types and rows, ignoring row order."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    schemas = [
        [(field.name, _type_name(field.type)) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], set(schemas[0]) ^ set(schemas[1])
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        left, right = actual[name].combine_chunks(), expected[name].combine_chunks()
        assert left.is_null().equals(right.is_null()), name
        if pa.types.is_list(left.type):
            assert left.value_lengths().equals(right.value_lengths()), name
            left, right = left.flatten(), right.flatten()
        values = [
            array.to_numpy(zero_copy_only=False)
            for array in (left.drop_null(), right.drop_null())
        ]
        if pa.types.is_floating(left.type):
            np.testing.assert_allclose(
                *values, rtol=tolerance, atol=tolerance, err_msg=name
            )
        else:
            np.testing.assert_array_equal(*values, err_msg=name)


def get_executed_plan(rows):
    """Execute a DataFrame and return its final physical plan."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def list_scratch_tables(spark):
    """Return the paths of the currently materialized intermediate tables."""
    return {
        marker.parent
        for marker in Path(get_shared_dir(spark).removeprefix("file:")).glob(
            "inter*/**/_SUCCESS"
        )
    }


def get_shuffle_write_bytes(spark):
    """Return the total shuffle bytes written by the session so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorList(True).head().totalShuffleWrite()


def get_job_count(spark):
    """Return the number of jobs started by the session so far."""
    return spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs()

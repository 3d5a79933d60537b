"""Helpers for reading and writing Parquet and CSV tables."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staymatch.cluster import get_total_cores
from staymatch.functions.sql import to_ddl
from staymatch.schema import TABLE_SCHEMAS

_MIN_SPLIT_BYTES = 4 << 20
# Input bytes per task for CPU-bound row processing, such as searching, decompression or heavy parsing.
CPU_BOUND_TASK_BYTES = 64 << 10


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` using its declared schema."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[table_name])).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def get_scan_bytes(df: DataFrame) -> int:
    """Return the size in bytes of a scan's input files, which Spark gets from the file listing."""
    return int(df._jdf.queryExecution().analyzed().stats().sizeInBytes())


def repartition_small_scan(df: DataFrame, min_task_bytes: int = 256 << 10) -> DataFrame:
    """Repartition a small, CPU-bound scan across the cores, with at least ``min_task_bytes`` of input per task.

    A scan that already has enough input splits is not shuffled.
    """
    scan_bytes = get_scan_bytes(df)
    num_partitions = min(get_total_cores(df.sparkSession), scan_bytes // min_task_bytes)
    return (
        df.repartition(num_partitions)
        if num_partitions > max(1, scan_bytes // _MIN_SPLIT_BYTES)
        else df
    )


def store_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` as Parquet, overwriting any existing table, and read the result back."""
    rows.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored_df.select(*rows.columns) if partition_by else stored_df


def materialize_csv(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as CSV with a header, overwriting any existing files, and read the result back."""
    rows.write.mode("overwrite").csv(path, header=True)
    return rows.sparkSession.read.schema(rows.schema).csv(path, header=True)


def records_to_df(
    spark: SparkSession, records: Sequence[Mapping], columns: Mapping[str, str]
) -> DataFrame:
    """Convert a small list of Python records, such as a metric history, to a DataFrame. Missing values become null."""
    schema = StructType.fromDDL(to_ddl(columns))
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    ).coalesce(1)

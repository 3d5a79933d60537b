"""Helpers for small-file I/O and directory listing on any file system that Spark is configured for."""

import json
import re
from urllib.parse import urlsplit

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a Hadoop URI, since Python workers cannot use the Hadoop API."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _glob(spark: SparkSession, directory: str, pattern: str):
    escaped_dir = re.sub(r"([*?\[\]{}\\])", r"\\\1", directory)
    fs, hadoop_path = resolve_hadoop_path(spark, f"{escaped_dir}/{pattern}")
    return fs.globStatus(hadoop_path) or []


def has_glob_match(spark: SparkSession, directory: str, pattern: str) -> bool:
    """Return whether any path in ``directory`` matches the glob ``pattern``."""
    return len(_glob(spark, directory, pattern)) > 0


def list_matching_paths(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted paths in ``directory`` that match the glob ``pattern``."""
    return sorted(
        status.getPath().toString() for status in _glob(spark, directory, pattern)
    )


def reads_from(rows: DataFrame, directory: str) -> bool:
    """Return whether ``rows`` has input files under ``directory``, which overwriting it would destroy."""
    fs, hadoop_path = resolve_hadoop_path(rows.sparkSession, directory)
    prefix = fs.makeQualified(hadoop_path).toUri().getRawPath() + "/"
    return fs.exists(hadoop_path) and any(
        urlsplit(uri).path.startswith(prefix) for uri in rows.inputFiles()
    )


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    write_bytes(spark, path, text.encode())


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file that the caller has just written to its final path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.rename(hadoop_path, resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"Could not rename {path} to {new_path}")


def delete_folder(spark: SparkSession, directory: str) -> None:
    """Recursively delete a directory. Use only on directories that the caller created."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    fs.delete(hadoop_path, True)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Parse a small JSON file. Return None if it is missing or invalid, such as after a partial write."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    try:
        return json.loads(read_bytes(spark, path))
    except json.JSONDecodeError:
        return None

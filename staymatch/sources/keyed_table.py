"""Merge-on-read upserts on plain Parquet: writes add versioned directories and reads return the latest row per key."""

import re
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from staymatch.functions.sql import to_ddl, quoted
from staymatch.operators.ordering import top_k_per_group
from staymatch.sources import files

_MERGED_AT_ONCE = 8


class _VersionRange(NamedTuple):
    """The inclusive range of versions, ``first`` to ``last``, stored in one directory."""

    first: int
    last: int

    @property
    def versions(self) -> int:
        return self.last - self.first + 1


class KeyedTable:
    """A versioned table with one current row per ``key``. Without a key, the table is append-only.

    An upsert writes only the changed rows. Rewriting a version overwrites it, which makes replays
    idempotent, and a version is not visible to readers until its write has committed.

    Compaction is tiered: eight older directories that span the same number of versions are merged into one, so the
    directory count and write amplification grow logarithmically with the number of versions. Compacted data is
    hash-partitioned into ``parts`` partitions and sorted by the ``lookup`` columns, which default to the key.
    Superseded directories are deleted at the next compaction, which gives readers time to finish, and only if
    this instance wrote them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        lookup: Sequence[str] = (),
        parts: int = 32,
    ):
        self._spark = spark
        self._path = path
        self._parts = parts
        self._key = list(key)
        self._lookup = [quoted(name) for name in lookup or key]
        self._written: set[_VersionRange] = set()

    def last_version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return max((folder.last for folder in self._folders()), default=-1)

    def read(
        self, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame | None:
        """Return the current snapshot, or None if nothing has been written.

        ``before`` selects the snapshot preceding that version, which must be one of the last two versions or later.
        ``keys`` is a materialized DataFrame of lookup column values, used to filter rows and prune partitions.
        """
        active_folders = self._folders()
        folders = [
            folder
            for folder in active_folders
            if before is None or folder.first < before
        ]
        if not folders:
            return None
        if before is not None and folders[-1].last >= before:
            raise ValueError(
                f"Version {before} of {self._path} has been merged with earlier ones"
            )

        uncompacted_paths = [
            self._location(folder) for folder in folders if folder.versions == 1
        ]
        rows = self._spark.read.parquet(
            *uncompacted_paths or [self._location(active_folders[-1])]
        ).where(lit(bool(uncompacted_paths)))
        if compacted_paths := [
            self._location(folder) for folder in folders if folder.versions > 1
        ]:
            schema, key_filter = to_ddl(
                {**dict(rows.dtypes), "_part": "int"}
            ), self._may_hold(keys)
            scans = (
                self._spark.read.schema(schema)
                .parquet(path)
                .where(key_filter)
                .drop("_part")
                for path in compacted_paths
            )
            rows = reduce(DataFrame.unionByName, scans, rows)
        if keys is not None:
            join_condition = " AND ".join(
                f"stored.{name} <=> wanted.{name}" for name in self._lookup
            )
            key_filter = keys.select(*self._lookup).distinct().alias("wanted")
            rows = rows.alias("stored").join(
                key_filter, expr(join_condition), "left_semi"
            )
        if self._key and len(folders) > 1:
            rows = top_k_per_group(rows, self._key, ["_version DESC"])
        return rows.drop("_version")

    def upsert(self, rows: DataFrame, version: int) -> None:
        """Insert or replace ``rows``, which must have unique keys. Only the latest version may be rewritten."""
        self._write(
            rows.selectExpr("*", f"{version}L AS _version").write,
            _VersionRange(version, version),
        )
        active_folders = self._folders()
        candidates = active_folders[:-2][-_MERGED_AT_ONCE:]
        if (
            len(candidates) == _MERGED_AT_ONCE
            and candidates[0].versions < _MERGED_AT_ONCE * candidates[-1].versions
        ):
            for superseded in self._written.difference(active_folders):
                files.delete_folder(self._spark, self._location(superseded))
            self._written.intersection_update(active_folders)
            self._compact(active_folders[:-2])

    def _compact(self, eligible: list[_VersionRange]) -> None:
        """Compact the latest eight ``eligible`` directories, cascading into each older tier the result would fill."""
        start = len(eligible) - _MERGED_AT_ONCE
        while start >= _MERGED_AT_ONCE - 1:
            if (
                eligible[start - _MERGED_AT_ONCE + 1].versions
                > eligible[-1].last - eligible[start].first + 1
            ):
                break
            start -= _MERGED_AT_ONCE - 1
        reader = self._spark.read.schema(
            self._spark.read.parquet(self._location(eligible[-1])).schema
        )
        scans = (
            reader.parquet(self._location(folder)).drop("_part")
            for folder in eligible[start:]
        )
        rows = reduce(DataFrame.unionByName, scans)
        compacted_range = _VersionRange(eligible[start].first, eligible[-1].last)
        if self._key:
            rows = top_k_per_group(rows, self._key, ["_version DESC"])
        if self._lookup:
            partitioned = rows.selectExpr("*", f"{self._part} AS _part").hint(
                "rebalance", "_part"
            )
            self._write(
                partitioned.sortWithinPartitions(
                    "_part", *self._lookup
                ).write.partitionBy("_part"),
                compacted_range,
            )
        else:
            self._write(rows.write, compacted_range)

    @property
    def _part(self) -> str:
        return f"int(pmod(xxhash64({', '.join(f'string({name})' for name in self._lookup)}), {self._parts}))"

    def _may_hold(self, keys: DataFrame | None) -> Column:
        """Build a predicate that prunes the partitions and row groups that cannot contain any of ``keys``."""
        if keys is None:
            return lit(True)
        leading_col = col(self._lookup[0])
        partition_ids, min_key, max_key = keys.select(
            expr(f"collect_set({self._part})"), F.min(leading_col), F.max(leading_col)
        ).first()
        return col("_part").isin(partition_ids) & (
            leading_col.between(lit(min_key), lit(max_key)) | leading_col.isNull()
        )

    def _folders(self) -> list[_VersionRange]:
        """List the committed version ranges that have not been superseded by compaction, oldest first."""
        markers = files.list_matching_paths(
            self._spark, self._path, "versions-*/_SUCCESS"
        )
        committed = (
            _VersionRange(
                *map(int, re.search(r"(\d+)-(\d+)/_SUCCESS$", marker).groups())
            )
            for marker in markers
        )
        active_folders = []
        for folder in sorted(
            committed, key=lambda folder: (folder.first, -folder.last)
        ):
            if not active_folders or folder.first > active_folders[-1].last:
                active_folders.append(folder)
        return active_folders

    def _location(self, folder: _VersionRange) -> str:
        return f"{self._path}/versions-{folder.first:010d}-{folder.last:010d}"

    def _write(self, writer, folder: _VersionRange) -> None:
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.mode("overwrite").parquet(self._location(folder))
        self._written.add(folder)

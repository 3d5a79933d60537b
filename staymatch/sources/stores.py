"""Persistent vocabulary and catalogue stores, updated incrementally without reprocessing the historical log."""

from pyspark.sql import DataFrame, SparkSession

from staymatch.cluster import ScratchFolder, run_concurrently
from staymatch.functions.sql import aggregate, literal, quoted
from staymatch.operators.catalog import build_catalog, get_distinct_variants
from staymatch.operators.examples import as_tokens
from staymatch.operators.sampling import merge_counts, normalize_counts
from staymatch.operators.search_log import SearchLog
from staymatch.operators.vocabulary import find_new_tokens
from staymatch.schema import PROPERTY_ID, SEARCH_LOG_SCHEMA
from staymatch.sources.keyed_table import KeyedTable
from staymatch.sources.tsv import parse_lines


def _checksum_sql(columns: str) -> str:
    """Return a SQL aggregate expression that computes an order-independent checksum of the rows."""
    return f"concat_ws('/', count(*), sum(CAST(xxhash64({columns}) AS decimal(28))))"


class VocabularyStore:
    """An indexed vocabulary that is append-only, so the indexes of existing embeddings remain stable."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path)

    def start(self, vocabulary: DataFrame) -> None:
        """Store the initial vocabulary. Passing the same one again is a no-op; a different one raises ``ValueError``."""
        vocabulary = vocabulary.selectExpr(
            "feature", "token", "idx", "date(NULL) AS added_on"
        )
        if self._table.last_version() < 0:
            self._table.upsert(vocabulary, 0)
            return
        initial_vocabulary = self.read().where("added_on IS NULL")
        if (
            initial_vocabulary.selectExpr(_checksum_sql("*")).first()
            != vocabulary.selectExpr(_checksum_sql("*")).first()
        ):
            raise ValueError("The store was started from another vocabulary")

    def extend(self, examples: DataFrame) -> None:
        """Append new tokens from ``examples``, which must have an ``event_date``. Reprocessing a day is a no-op."""
        self._table.upsert(
            find_new_tokens(self.read(), examples), self._table.last_version() + 1
        )

    def read(self) -> DataFrame:
        return self._table.read()


class VariantStore:
    """Stores the distinct variants seen for each property, from which its catalogue averages are computed."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, lookup=[PROPERTY_ID])

    def add(
        self, records: DataFrame, version: int, scratch: ScratchFolder
    ) -> DataFrame:
        """Store new variants and return all variants of the properties in ``records``, flagged with ``is_new``.

        The store is read once, and only for those properties.
        """
        incoming = scratch.store(get_distinct_variants(records))
        variants = incoming.selectExpr("*", "true AS is_new")
        existing = self._table.read(before=version, keys=incoming)
        if existing is not None:
            combined = variants.unionByName(existing.selectExpr("*", "false AS is_new"))
            variants = scratch.store(
                aggregate(combined, incoming.columns, {"is_new": "every(is_new)"})
            )
        self._table.upsert(variants.where("is_new").drop("is_new"), version)
        return variants


class CatalogStore:
    """Stores the catalogue and each property's train count, updated incrementally by merging batches.

    A batch is committed by writing its receipts (a name and a content checksum) as the last step of a merge.
    A merge that fails before committing is invisible to readers and is overwritten by the next one.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._receipts = KeyedTable(spark, f"{path}/receipts", lookup=["name"])
        self._variants = VariantStore(spark, f"{path}/variants")
        self._properties = KeyedTable(spark, f"{path}/properties", [PROPERTY_ID])

    def merge(self, batch: SearchLog, name: str) -> None:
        """Merge a batch of searches once per ``name``. Reusing a name with different searches raises ``ValueError``."""
        with ScratchFolder(self._spark) as scratch:
            receipt = scratch.store(
                aggregate(
                    batch.searches,
                    [],
                    {"name": literal(name), "digest": _checksum_sql("*")},
                )
            )
            existing_receipts = self._receipts.read(keys=receipt)
            if existing_receipts is None or existing_receipts.isEmpty():
                self._merge(batch, receipt, scratch)
            elif existing_receipts.intersect(receipt).isEmpty():
                raise ValueError(
                    f"The delivery {name!r} was merged before with other searches"
                )

    def merge_files(self, lines: DataFrame, amenities: DataFrame) -> None:
        """Merge the well-formed searches in the ``lines`` of raw input files, skipping files already merged.

        Files are identified by both name and checksum, so new content under a reused name is still merged.
        """
        with ScratchFolder(self._spark) as scratch:
            checksums = aggregate(
                lines, ["file_name"], {"digest": _checksum_sql("line_text")}
            )
            receipts = scratch.store(checksums.withColumnRenamed("file_name", "name"))
            existing_receipts = self._receipts.read(keys=receipts)
            if existing_receipts is not None and not existing_receipts.isEmpty():
                receipts = scratch.store(receipts.subtract(existing_receipts))
                if receipts.isEmpty():
                    return
                lines = lines.join(
                    receipts.selectExpr("name AS file_name"), "file_name", "left_semi"
                )
            searches = (
                parse_lines(lines).where("NOT malformed").selectExpr(*SEARCH_LOG_SCHEMA)
            )
            self._merge(SearchLog(searches, amenities), receipts, scratch)

    def _merge(
        self, batch: SearchLog, receipts: DataFrame, scratch: ScratchFolder
    ) -> None:
        version = self._deliveries()
        variants, counts = run_concurrently(
            self._spark,
            lambda: self._variants.add(batch.records, version, scratch).drop("is_new"),
            lambda: scratch.store(batch.train_counts),
        )
        existing = self._properties.read(
            before=version, keys=as_tokens(variants.select(PROPERTY_ID), [PROPERTY_ID])
        )
        catalog = build_catalog(variants, batch.amenities)
        properties = catalog.join(
            merge_counts(counts, existing), PROPERTY_ID, "left"
        ).fillna(0, "train_rows")
        self._properties.upsert(properties, version)
        self._receipts.upsert(receipts, version)

    def read(self) -> DataFrame:
        """Return the current catalogue with ``train_rows`` and ``sampling_prob``."""
        return normalize_counts(self._properties.read(before=self._deliveries()))

    def read_with_outcome(self) -> DataFrame:
        """Like ``read``, plus each row's ``outcome`` in the latest batch: ``inserted``, ``updated`` or ``unchanged``."""
        current = self.read()
        previous = self._properties.read(before=self._deliveries() - 1)
        if previous is None:
            return current.selectExpr("*", "'inserted' AS outcome")
        features_sql = f"struct({', '.join(quoted(name) for name in previous.columns if name != 'train_rows')})"
        outcome_sql = f"IF(_earlier IS NULL, 'inserted', IF(_earlier = {features_sql}, 'unchanged', 'updated'))"
        joined = current.join(
            previous.selectExpr(PROPERTY_ID, f"{features_sql} AS _earlier"),
            PROPERTY_ID,
            "left",
        )
        return joined.selectExpr("* EXCEPT (_earlier)", f"{outcome_sql} AS outcome")

    def _deliveries(self) -> int:
        return self._receipts.last_version() + 1

"""Streaming jobs that incrementally update the prepared tables. ``log.searches`` is a stream; amenities are static."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from staymatch.cluster import ScratchFolder, materialize
from staymatch.operators.catalog import (
    to_candidates,
    aggregate_amenities,
    aggregate_attributes,
)
from staymatch.operators.examples import (
    count_clicks_per_search,
    deduplicate_searches,
    to_examples,
    with_click_list,
)
from staymatch.operators.sampling import merge_counts, normalize_counts
from staymatch.operators.search_log import SearchLog
from staymatch.schema import (
    CANDIDATE_SCHEMA,
    PROPERTY_ID,
    PROPERTY_CATEGORICALS,
    VALIDATION_EXAMPLE_SCHEMA,
)
from staymatch.sources.keyed_table import KeyedTable
from staymatch.sources.stores import VariantStore
from staymatch.streaming.runner import StreamJob


class _SearchLogJob(StreamJob):
    def __init__(self, log: SearchLog, folder: str):
        super().__init__(log.amenities.sparkSession, folder)
        self._log = log


class ImpressionStream(_SearchLogJob):
    """Appends the impressions of every search. The query is stateless, and Spark's file sink writes each row exactly once."""

    def writer(self) -> DataStreamWriter:
        return self._log.impressions.writeStream.format("parquet").option(
            "path", self.table_path
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(self._log.impressions.schema).parquet(
            self.table_path
        )


class SamplingProbabilityStream(_SearchLogJob):
    """Upserts the train counts changed by each micro-batch.

    Clicks are pre-aggregated map-side, so a popular property shuffles only one row per task. Every micro-batch
    changes the total and therefore every probability, so probabilities are computed at read time.
    """

    def __init__(self, log: SearchLog, folder: str):
        super().__init__(log, folder)
        self._table = KeyedTable(self.spark, self.table_path, [PROPERTY_ID])

    def writer(self) -> DataStreamWriter:
        return self._log.searches.writeStream.foreachBatch(self._add)

    def read(self) -> DataFrame:
        return normalize_counts(
            self._or_empty(
                self._table.read(), {PROPERTY_ID: "string", "train_rows": "bigint"}
            )
        )

    def _add(self, searches: DataFrame, batch_id: int) -> None:
        with ScratchFolder(self.spark) as scratch:
            counts = scratch.store(replace(self._log, searches=searches).train_counts)
            self._table.upsert(
                merge_counts(counts, self._table.read(before=batch_id, keys=counts)),
                batch_id,
            )


class CatalogStream(_SearchLogJob):
    """Upserts the properties that have a new variant in each micro-batch.

    Previously seen variants are stored in a table. Spark's streaming deduplication would shuffle every record
    and send all duplicates of a popular variant to one task, so each micro-batch is first reduced to its distinct variants.
    """

    def __init__(self, log: SearchLog, folder: str):
        super().__init__(log, folder)
        self._variants = VariantStore(self.spark, f"{folder}/variants")
        self._table = KeyedTable(self.spark, self.table_path, [PROPERTY_ID])

    def writer(self) -> DataStreamWriter:
        amenity_flags = materialize(aggregate_amenities(self._log.amenities))
        return self._log.records.select(
            *PROPERTY_CATEGORICALS
        ).writeStream.foreachBatch(partial(self._merge, amenity_flags))

    def read(self) -> DataFrame:
        return self._or_empty(self._table.read(), CANDIDATE_SCHEMA)

    def _merge(
        self, amenity_flags: DataFrame, records: DataFrame, batch_id: int
    ) -> None:
        with ScratchFolder(self.spark) as scratch:
            attributes = aggregate_attributes(
                self._variants.add(records, batch_id, scratch), is_new="any(is_new)"
            )
            self._table.upsert(
                to_candidates(attributes.where("is_new").drop("is_new"), amenity_flags),
                batch_id,
            )


class ValidationStream(_SearchLogJob):
    """Upserts the searches that have validation clicks in each micro-batch.

    A search can be logged again at any time and the number of searches is unbounded, so the output table serves
    as the state: each micro-batch's searches are looked up in it and merged with their new clicks.
    """

    def __init__(self, log: SearchLog, folder: str):
        super().__init__(log, folder)
        self._table = KeyedTable(self.spark, self.table_path, ["search_id"])

    def writer(self) -> DataStreamWriter:
        return to_examples(self._log.validation_clicks).writeStream.foreachBatch(
            self._merge
        )

    def read(self) -> DataFrame:
        stored = self._table.read()
        return self._or_empty(
            None if stored is None else with_click_list(stored),
            VALIDATION_EXAMPLE_SCHEMA,
        )

    def _merge(self, clicks: DataFrame, batch_id: int) -> None:
        with ScratchFolder(self.spark) as scratch:
            clicks = scratch.store(clicks)
            existing = self._table.read(before=batch_id, keys=clicks)
            combined = (
                clicks
                if existing is None
                else clicks.unionByName(existing.drop("tallies"))
            )
            self._table.upsert(
                deduplicate_searches(combined).join(
                    count_clicks_per_search(clicks, existing), "search_id"
                ),
                batch_id,
            )

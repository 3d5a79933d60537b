"""Incremental updates of stored datasets with new daily data and late-arriving files."""

from pyspark.sql import DataFrame, SparkSession

from staymatch.cluster import output_path
from staymatch.operators.examples import cast_model_inputs
from staymatch.operators.vocabulary import build_vocabulary, with_token_index
from staymatch.plans.inputs import read_search_log
from staymatch.sources.stores import CatalogStore, VocabularyStore
from staymatch.sources.tables import read_table


def vocabulary_extend(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the training vocabulary, then append each later day's new tokens, keeping existing indexes stable."""
    log = read_search_log(spark, data_dir)
    store = VocabularyStore(spark, output_path(spark, out_dir, "vocabulary_store"))
    store.start(with_token_index(build_vocabulary(log.train)))
    store.extend(cast_model_inputs(log.validation_clicks))
    return store.read()


def late_delivery_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the search log's catalog and counts, then merge in the valid lines of the late-arriving files.

    Rerunning with the same ``out_dir`` merges only the files that have not been processed yet.
    """
    log = read_search_log(spark, data_dir)
    store = CatalogStore(spark, output_path(spark, out_dir, "catalog_store"))
    store.merge(log, "search_log")
    store.merge_files(read_table(spark, data_dir, "search_log_lines"), log.amenities)
    return store.read_with_outcome()

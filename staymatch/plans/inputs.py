"""Input readers shared across jobs."""

from pyspark.sql import DataFrame, SparkSession

from staymatch.cluster import run_concurrently, materialize_all
from staymatch.functions.vectors import is_valid_vector
from staymatch.model.weights import Model
from staymatch.operators.examples import cast_model_inputs
from staymatch.operators.impressions import search_features
from staymatch.operators.search_log import SearchLog
from staymatch.schema import EMBEDDING_DIM
from staymatch.sources.model_store import import_model
from staymatch.sources.tables import read_table, repartition_small_scan


def read_search_log(spark: SparkSession, data_dir: str) -> SearchLog:
    """Read the search log and amenities tables from ``data_dir``."""
    return SearchLog(
        repartition_small_scan(read_table(spark, data_dir, "search_log")),
        read_table(spark, data_dir, "amenities"),
    )


def read_search_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all logged searches and derive the query tower's input features, without exploding the impressions."""
    return cast_model_inputs(
        search_features(
            repartition_small_scan(read_table(spark, data_dir, "search_log"))
        )
    )


def read_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the query embeddings, filtering out invalid vectors."""
    return repartition_small_scan(read_table(spark, data_dir, "query_vectors")).where(
        is_valid_vector("vector", EMBEDDING_DIM)
    )


def read_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the property embeddings, filtering out invalid vectors."""
    return read_table(spark, data_dir, "property_vectors").where(
        is_valid_vector("vector", EMBEDDING_DIM)
    )


def load_model_and_materialize(
    spark: SparkSession, data_dir: str, *tables: DataFrame
) -> tuple[Model, *tuple[DataFrame, ...]]:
    """Load and validate the saved model in ``data_dir`` while concurrently materializing ``tables``."""
    model, materialized = run_concurrently(
        spark, lambda: import_model(spark, data_dir), lambda: materialize_all(*tables)
    )
    return model, *materialized

"""Diagnostic reports on the search log, delivered files and prepared datasets, to review before relying on a model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from staymatch.cluster import materialize
from staymatch.operators import profiling
from staymatch.operators.batching import assign_batches
from staymatch.operators.catalog import count_variants
from staymatch.operators.examples import filter_finite_numerics
from staymatch.operators.ordering import top_k_rows
from staymatch.operators.sampling import CountMinSketch, normalize_counts
from staymatch.operators.vocabulary import build_vocabulary, estimate_vocabulary_sizes
from staymatch.plans.inputs import read_search_log
from staymatch.schema import CATEGORICALS, PROPERTY_ID, PROPERTY_CATEGORICALS
from staymatch.sources.datasets import CANDIDATE_LAYOUT, TRAINER_LAYOUT
from staymatch.sources.tables import (
    CPU_BOUND_TASK_BYTES,
    read_table,
    repartition_small_scan,
)
from staymatch.sources.tfrecord import audit_files
from staymatch.sources.tsv import infer_types


def top_clicked_properties(
    spark: SparkSession, data_dir: str, k: int = 20
) -> DataFrame:
    """Return the top ``k`` properties by training example count, with their attributes and sampling probability."""
    search_log = read_search_log(spark, data_dir)
    top_properties = top_k_rows(
        normalize_counts(search_log.train_counts),
        ["-train_rows", PROPERTY_ID],
        k,
        "place",
    )
    enriched = search_log.catalog.join(broadcast(top_properties), PROPERTY_ID)
    return enriched.select(
        "place", *PROPERTY_CATEGORICALS, "train_rows", "sampling_prob"
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of nulls in each impression column."""
    return profiling.null_fractions(read_search_log(spark, data_dir).impressions)


def log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of the records that data preparation drops, fails to parse or duplicates."""
    search_log = read_search_log(spark, data_dir)
    return profiling.profile_log_quality(search_log.searches, search_log.amenities)


def property_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count impressions for each property and feature combination."""
    search_log = read_search_log(spark, data_dir)
    return count_variants(search_log.records, search_log.amenities)


def split_sizes_by_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training and validation set sizes for each possible cutoff date."""
    return profiling.split_sizes(read_search_log(spark, data_dir).clicks)


def feature_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and variance of each numeric feature over the training set."""
    return profiling.compute_moments(read_search_log(spark, data_dir).train)


def batch_feature_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature moments for each batch of the unshuffled training set to show drift between batches."""
    examples = materialize(
        filter_finite_numerics(read_search_log(spark, data_dir).train)
    )
    return profiling.compute_moments(
        assign_batches(examples, examples.columns), by=["batch_id"]
    )


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feature's values missing from the training vocabulary in the train, validation and catalog datasets."""
    search_log = read_search_log(spark, data_dir)
    train = materialize(search_log.train.selectExpr(*CATEGORICALS))
    datasets = {
        "train": train,
        "val": search_log.validation,
        "candidates": search_log.catalog,
    }
    return profiling.compute_vocabulary_coverage(datasets, build_vocabulary(train))


def catalog_train_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training-serving skew between property attributes in the training set and the retrieval catalog."""
    search_log = read_search_log(spark, data_dir)
    return profiling.serving_skew(search_log.train, search_log.catalog)


def approx_sampling_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sampling probabilities with a mergeable count-min sketch, bounded in size regardless of the catalog."""
    items = read_search_log(spark, data_dir).train.select(PROPERTY_ID)
    count_min = CountMinSketch()
    sketch = materialize(count_min.summarize(items.selectExpr("*", "1L AS train_rows")))
    return count_min.estimate(sketch, items.distinct())


def approx_vocabulary_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each vocabulary's size, so embedding tables can be sized without building them."""
    return estimate_vocabulary_sizes(read_search_log(spark, data_dir).train)


def tsv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types for each delivered TSV file, showing where a malformed value forces a column to string."""
    return infer_types(
        repartition_small_scan(read_table(spark, data_dir, "search_log_lines"))
    )


def tfrecord_shard_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each exported file is a valid TFRecord shard and how many records a trainer would reject."""
    shard_files = repartition_small_scan(
        read_table(spark, data_dir, "record_shards"), CPU_BOUND_TASK_BYTES
    )
    return audit_files(shard_files, {"candidates": CANDIDATE_LAYOUT}, TRAINER_LAYOUT)

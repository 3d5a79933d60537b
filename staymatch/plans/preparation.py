"""Jobs that prepare the training datasets from the raw search log."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from staymatch.cluster import (
    ScratchFolder,
    run_concurrently,
    materialize,
    output_path,
    scratch_path,
)
from staymatch.functions.sql import aggregate, union_with_label, literal
from staymatch.operators.batching import assign_batches, assign_shuffled_batches
from staymatch.operators.examples import (
    count_clicks_per_search,
    with_running_click_list,
)
from staymatch.operators.lookup import as_indexes
from staymatch.operators.sampling import (
    sampling_probabilities,
    with_sampling_probability,
    normalize_counts,
)
from staymatch.operators.search_log import SearchLog
from staymatch.operators.vocabulary import build_vocabulary, with_token_index
from staymatch.plans.inputs import read_search_log
from staymatch.schema import (
    CATEGORICALS,
    VALIDATION_CUTOFF_DATE,
    PROPERTY_ID,
    PROPERTY_CATEGORICALS,
    SEARCH_LOG_SCHEMA,
    TABLE_SCHEMAS,
)
from staymatch.sources.datasets import (
    CANDIDATE_LAYOUT,
    EXPORT_LAYOUT,
    DatasetPaths,
    read_rows,
    write_rows,
)
from staymatch.sources.tables import store_table
from staymatch.sources.tfrecord import Layout
from staymatch.sources.tsv import ingest_lines, read_lines, read_tsv

EXAMPLE_KEY = ("search_id", "impression_rank", PROPERTY_ID)


def prepare(
    spark: SparkSession,
    searches_path: str,
    amenities_path: str,
    out_dir: str,
    cutoff: date = VALIDATION_CUTOFF_DATE,
    file_format: str = "tfrecord",
    **csv_options,
) -> None:
    """Build the five datasets from the search log and amenities TSV files.

    The input is parsed once and staged as Parquet, so each output reads only the columns and dates it needs.
    """
    with ScratchFolder(spark) as scratch:
        searches, amenities = run_concurrently(
            spark,
            lambda: scratch.store(
                read_tsv(spark, searches_path, SEARCH_LOG_SCHEMA, **csv_options)
            ),
            lambda: scratch.store(
                read_tsv(
                    spark, amenities_path, TABLE_SCHEMAS["amenities"], **csv_options
                )
            ),
        )
        write_datasets(SearchLog(searches, amenities, cutoff), out_dir, file_format)


def ingest(
    spark: SparkSession, delivery_path: str, out_dir: str, **line_options
) -> DataFrame:
    """Parse a delivery of raw search files into ``searches``, quarantining malformed lines."""
    return ingest_lines(
        read_lines(spark, delivery_path, **line_options), f"{out_dir}/searches"
    )


def write_datasets(log: SearchLog, out_dir: str, file_format: str = "tfrecord") -> None:
    """Write ``candidates``, ``train``, ``val``, ``vocab`` and ``prob``, overwriting any existing output.

    The last two are built from the training examples only, to prevent leakage from the validation period.
    """
    spark = log.searches.sparkSession
    paths = DatasetPaths.of(out_dir)

    def write_train_and_lookups() -> None:
        with ScratchFolder(spark) as scratch:
            train = scratch.store(log.train)
            write_tasks = lambda: write_rows(
                train, paths.train, file_format
            ), lambda: write_lookups(train, paths)
            run_concurrently(spark, *write_tasks)

    run_concurrently(
        spark,
        write_train_and_lookups,
        lambda: write_rows(log.validation_with_lists, paths.val, file_format),
        lambda: write_rows(log.catalog, paths.candidates, file_format),
    )


def write_lookups(train: DataFrame, paths: DatasetPaths) -> None:
    """Write the ``vocab`` and ``prob`` lookup tables from materialized training examples."""
    run_concurrently(
        train.sparkSession,
        lambda: store_table(with_token_index(build_vocabulary(train)), paths.vocab),
        lambda: store_table(sampling_probabilities(train), paths.prob),
    )


def summarize_datasets(
    spark: SparkSession, folder: str, file_format: str = "tfrecord"
) -> DataFrame:
    """Summarize the five datasets per candidate: train and validation counts, vocabulary index and probability."""
    id_layout = Layout({PROPERTY_ID: "string"})
    examples = {
        split: read_rows(spark, f"{folder}/{split}", id_layout, file_format).select(
            PROPERTY_ID
        )
        for split in ("train", "val")
    }
    count_exprs = {
        f"{split}_rows": f"count_if(dataset = '{split}')" for split in examples
    }
    vocabulary = spark.read.parquet(f"{folder}/vocab").where(
        f"feature = {literal(PROPERTY_ID)}"
    )
    return (
        read_rows(spark, f"{folder}/candidates", CANDIDATE_LAYOUT, file_format)
        .select(*PROPERTY_CATEGORICALS)
        .join(
            aggregate(
                union_with_label("dataset", **examples), [PROPERTY_ID], count_exprs
            ),
            PROPERTY_ID,
            "left",
        )
        .fillna(0, list(count_exprs))
        .join(
            vocabulary.selectExpr(f"token AS {PROPERTY_ID}", "idx"), PROPERTY_ID, "left"
        )
        .join(
            spark.read.parquet(f"{folder}/prob").select(PROPERTY_ID, "sampling_prob"),
            PROPERTY_ID,
            "left",
        )
    )


def impression_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per property impression, with amenities, click label and date features."""
    return read_search_log(spark, data_dir).impressions


def candidate_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate property with its features averaged over its distinct variants and rounded up."""
    return read_search_log(spark, data_dir).catalog


def train_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clicks before the cutoff date, with categoricals cast to strings and numerics to floats."""
    return read_search_log(spark, data_dir).train


def validation_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-engagement click and ranked click list of each clicked search on or after the cutoff."""
    return read_search_log(spark, data_dir).validation_with_lists


def running_click_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each validation click, list the properties in the same search with equal or higher engagement."""
    columns = [*EXAMPLE_KEY, "impression_is_trans", "impression_num_clicks"]
    clicks = read_search_log(spark, data_dir).validation_clicks.select(columns)
    return with_running_click_list(clicks, materialize(count_clicks_per_search(clicks)))


def vocabulary_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the sorted, indexed vocabulary of every categorical feature in the training set."""
    vocabulary = with_token_index(
        build_vocabulary(read_search_log(spark, data_dir).train)
    )
    return store_table(vocabulary, output_path(spark, out_dir, "vocab"))


def sampling_probability(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each property's count and relative frequency in the training examples."""
    return store_table(
        normalize_counts(read_search_log(spark, data_dir).train_counts),
        output_path(spark, out_dir, "prob"),
    )


def attach_sampling_prob(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the property's sampling probability to every training and validation example, defaulting to 0."""
    log = read_search_log(spark, data_dir)
    examples = materialize(
        union_with_label("dataset", train=log.train, val=log.validation).select(
            "dataset", *EXAMPLE_KEY
        )
    )
    probabilities = materialize(
        sampling_probabilities(examples.where("dataset = 'train'"))
    )
    return with_sampling_probability(examples, probabilities, kind="float")


def index_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the categoricals of every training and validation example as vocabulary indexes (0 if unknown)."""
    log = read_search_log(spark, data_dir)
    examples = union_with_label("dataset", train=log.train, val=log.validation)
    examples = materialize(
        examples.selectExpr("dataset", "search_id", "impression_rank", *CATEGORICALS)
    )
    return as_indexes(
        examples,
        with_token_index(build_vocabulary(examples.where("dataset = 'train'"))),
    )


def sequential_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential batches to validation searches (ordered by numeric ID) and candidates (by string ID)."""
    log = read_search_log(spark, data_dir)
    searches = log.validation_clicks.selectExpr(
        "string(search_id) AS row_key", "search_id"
    ).distinct()
    properties = log.catalog.selectExpr(
        f"{PROPERTY_ID} AS row_key", "bigint(NULL) AS search_id"
    )
    row_keys = union_with_label("dataset", val=searches, candidates=properties)
    return assign_batches(row_keys, ["search_id", "row_key"], per="dataset").drop(
        "search_id"
    )


def shuffled_batches(
    spark: SparkSession, data_dir: str, epochs: int = 3, seed: int = 0
) -> DataFrame:
    """Split the full training set into batches, in a new pseudo-random order for each epoch."""
    return assign_shuffled_batches(
        materialize(read_search_log(spark, data_dir).train.select(*EXAMPLE_KEY)),
        epochs,
        seed=seed,
    )


def tfrecord_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the examples as gzipped TFRecord shards under ``train`` and ``val``, then read them back."""
    out_dir = out_dir or scratch_path(spark, "export")
    log = read_search_log(spark, data_dir)
    run_concurrently(
        spark,
        lambda: write_rows(log.train, f"{out_dir}/train"),
        lambda: write_rows(log.validation_with_lists, f"{out_dir}/val"),
    )
    exported = {
        split: read_rows(spark, f"{out_dir}/{split}", EXPORT_LAYOUT)
        for split in ("train", "val")
    }
    return union_with_label("dataset", **exported)

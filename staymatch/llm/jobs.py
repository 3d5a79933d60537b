"""Jobs that run each operator with its production settings on the Parquet tables in a data directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract

from staymatch.cluster import output_path
from staymatch.llm import (
    decontamination,
    line_dedup,
    quality,
    sharding,
    substring_dedup,
    token_counts,
    url_filter,
)
from staymatch.llm.exact_dedup import ExactDeduplicator
from staymatch.llm.jaccard_join import JaccardJoin
from staymatch.llm.sentence_pieces import Tokenizer, encode_documents
from staymatch.sources.tables import repartition_small_scan

URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
# Hold out 20% of the documents from quality classifier training.
HELD_OUT = "crc32(string(doc_id)) % 5 = 0"
MODEL_FILE = "piece_bpe_32k.model"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``benchmark`` table."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the quality classifier's training labels, excluding the holdout set."""
    return read(spark, data_dir, "labels").where(f"NOT ({HELD_OUT})")


def load_tokenizer(spark: SparkSession, model_path: str | None = None) -> Tokenizer:
    """Load the tokenizer from ``model_path``, defaulting to ``MODEL_FILE`` in ``$TOKENIZER_DIR``."""
    return Tokenizer(
        spark,
        model_path
        or "file://" + os.path.abspath(f"{os.environ['TOKENIZER_DIR']}/{MODEL_FILE}"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, and flag those held out from training."""
    doc_stats = quality.compute_document_statistics(_read_documents(spark, data_dir))
    predictions = quality.fit_quality_model(
        doc_stats, load_training_labels(spark, data_dir)
    ).predictions(doc_stats)
    return predictions.selectExpr(
        "doc_id", f"{HELD_OUT} AS held_out", "score", "predicted"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to its site's reputation.

    Pages are joined to labels on the document id at the end of the URL path. A page counts as good if its document
    is labeled high quality and non-toxic.
    """
    pages = read(spark, data_dir, "pages")
    doc_id = regexp_extract(
        url_filter.extract_path(col("url")), r"/([0-9]+)(\.html|/)?$", 1
    ).try_cast("bigint")
    labeled_pages = pages.select("url", doc_id.alias("doc_id")).join(
        read(spark, data_dir, "labels"), "doc_id"
    )
    url_labels = labeled_pages.selectExpr("url", "quality = 1 AND toxic = 0 AS good")
    return url_filter.classify_urls(pages, url_labels, url_filter.UrlPolicy(URL_RULES))


def encoded_documents(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check whether they decode to the original text."""
    return encode_documents(
        _read_documents(spark, data_dir), load_tokenizer(spark, model_path)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document matches a benchmark item."""
    return decontamination.flag_contamination(
        _read_documents(spark, data_dir), read(spark, data_dir, "benchmark")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines and runs of lines that appear earlier in the corpus from each document."""
    cleaned = line_dedup.remove_repeated_line_runs(
        _read_documents(spark, data_dir), run_lines=1, gram_lines=1
    )
    return cleaned.selectExpr(
        "doc_id", "text", "n_removed", "bigint(size(spans)) AS n_runs"
    )


def document_shards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, shards: int = 64
) -> DataFrame:
    """Write the documents to the given number of shards and return each document's shard assignment."""
    path = output_path(spark, out_dir, "shards")
    sharded_docs = sharding.write_shards(
        read(spark, data_dir, "documents"), path, sharding.make_shard_names(shards)
    )
    return sharded_docs.selectExpr(
        "doc_id", "shard", "bigint(coalesce(octet_length(text), 0)) AS n_bytes"
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 400-byte substrings and return each document's remaining text, counts and digest.

    ``n_bytes`` is the size before removal. If a removal splits a multibyte character, its remaining bytes appear
    in ``text`` as U+FFFD; the counts and digest are computed on the raw bytes.
    """
    return substring_dedup.remove_repeated_substrings(
        _read_documents(spark, data_dir)
    ).selectExpr(
        "doc_id",
        "octet_length(kept) + n_removed AS n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "make_valid_utf8(string(kept)) AS text",
    )


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 400-byte substrings and return only each document's counts and digest."""
    return texts_without_repeats(spark, data_dir).drop("text")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard similarity of at least 0.8."""
    return JaccardJoin(_read_documents(spark, data_dir)).components()


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark the latest document (largest id) as kept."""
    return ExactDeduplicator(
        _read_documents(spark, data_dir), keep="largest", fold_case=True
    ).groups()


def document_token_counts(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, with its language and source."""
    tokenizer = load_tokenizer(spark, model_path)
    return token_counts.count_document_tokens(
        _read_documents(spark, data_dir), tokenizer, ("doc_id", "lang", "source")
    )

"""Corpus preprocessing pipeline: quality filtering, deduplication, benchmark decontamination and tokenization.

Each stage takes a Spark session, the remaining documents and the data directory, which also contains ``labels``
and ``benchmark``. Every stage except the last returns the retained rows with the ``documents`` schema.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from staymatch.llm import decontamination, jobs, quality
from staymatch.llm.corpus import Succession
from staymatch.llm.exact_dedup import ExactDeduplicator
from staymatch.llm.jaccard_join import JaccardJoin
from staymatch.llm.sentence_pieces import encode_documents
from staymatch.sources.tables import repartition_small_scan


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the quality classifier on the labelled documents and filter out the documents it rejects."""
    docs = repartition_small_scan(docs)
    return quality.fit_quality_model(
        quality.compute_document_statistics(docs),
        jobs.load_training_labels(spark, sf_dir),
    ).accepted(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the smallest id."""
    return ExactDeduplicator(docs, fold_case=True).deduplicated()


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates (shingle Jaccard similarity >= 0.8), keeping the smallest id in each cluster."""
    return JaccardJoin(docs).deduplicated()


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated with a benchmark item."""
    return decontamination.decontaminate(docs, jobs.read(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and verify that they decode to the original text."""
    return encode_documents(docs, jobs.load_tokenizer(spark))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory.

    A completed stage deletes its intermediate tables and the previous result, so at most two results exist at a time.
    """
    docs = Succession(jobs.read(spark, sf_dir, "documents"))
    for _, stage in STAGES:
        docs.then(partial(stage, spark, sf_dir=sf_dir))
    return docs.rows

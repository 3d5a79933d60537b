import hashlib

import pytest
from pyspark.sql.functions import length

from staymatch.llm import jobs, jobs_sql
from staymatch.llm.exact_dedup import ExactDeduplicator
from tests.llm.samples import (
    collect_by_id,
    make_documents_df,
    collect_sorted,
    make_edge_case_id_rows,
)
from tests.support import assert_same_rows, run_duckdb_sql

TEXTS = ["Abc", "abc", "ABC", "abd", "École", "école", "ÉCOLE", "İ", "i", None, "", " "]
TEXTS += ["x" * 3_000_000, "X" * 3_000_000]


def expected_groups(texts, select_keep_id, fold_case):
    normalized = [
        (text or "").encode().lower() if fold_case else (text or "").encode()
        for text in texts
    ]
    ids_by_text = {
        text: [doc_id for doc_id, other in enumerate(normalized) if other == text]
        for text in set(normalized)
    }
    return {
        doc_id: (
            select_keep_id(ids_by_text[text]),
            len(ids_by_text[text]),
            doc_id == select_keep_id(ids_by_text[text]),
            sha256(text),
        )
        for doc_id, text in enumerate(normalized)
    }


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize(
    "keep, keeper, fold_case", [("smallest", min, False), ("largest", max, True)]
)
def test_groups_edge_case_texts(spark, keep, keeper, fold_case):
    actual = ExactDeduplicator(
        make_documents_df(spark, TEXTS), keep, fold_case
    ).groups()
    assert collect_by_id(actual) == expected_groups(TEXTS, keeper, fold_case)


def test_groups_are_exact_with_hash_collisions_and_skew(spark):
    texts = [f"{i % 50:03d}" if i % 3 == 0 else "hot" for i in range(1200)] + [
        "one",
        "alone",
    ]
    actual = ExactDeduplicator(
        make_documents_df(spark, texts), content_hash=length
    ).groups()
    assert collect_by_id(actual) == expected_groups(texts, min, fold_case=False)


def test_counts_duplicate_rows_once_and_keeps_null_or_conflicting_ids(spark):
    docs = make_documents_df(spark, make_edge_case_id_rows("same", "other"))
    deduplicator = ExactDeduplicator(docs)
    assert collect_sorted(deduplicator.groups().drop("text_sha256")) == collect_sorted(
        [
            (1, 1, 2, True),
            (2, 1, 2, False),
            (None, None, 1, True),
            (3, 3, 1, True),
            (3, 3, 1, True),
        ]
    )
    deduplicated = deduplicator.deduplicated()
    assert deduplicated.columns == docs.columns
    assert collect_sorted(deduplicated.select("doc_id", "text")) == collect_sorted(
        [(1, "same"), (None, "same"), (3, "same"), (3, "other")]
    )


def test_handles_empty_input(spark):
    deduplicator = ExactDeduplicator(make_documents_df(spark, []))
    assert deduplicator.groups().isEmpty() and deduplicator.deduplicated().isEmpty()


def test_job_matches_reference_sql(spark, data_dir):
    assert_same_rows(
        jobs.exact_duplicate_groups(spark, data_dir),
        run_duckdb_sql(jobs_sql.EXACT_DUPLICATE_GROUPS, data_dir),
    )

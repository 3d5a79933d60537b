"""Test that streaming and incremental merges match the batch result regardless of input batching or interruptions."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from staymatch.operators.examples import cast_model_inputs
from staymatch.operators.search_log import SearchLog
from staymatch.operators.vocabulary import build_vocabulary, with_token_index
from staymatch.plans import maintenance, maintenance_sql
from staymatch.plans.inputs import read_search_log
from staymatch.schema import PROPERTY_ID
from staymatch.sources import keyed_table
from staymatch.sources.keyed_table import KeyedTable
from staymatch.sources.stores import CatalogStore, VocabularyStore
from staymatch.sources.tables import read_table
from tests.samples import (
    SAMPLE_AMENITIES,
    SAMPLE_SEARCHES,
    make_search_log,
    make_impression_record,
    search,
)
from tests.support import assert_same_rows, run_duckdb_sql


def make_log_job_factory(job):
    return lambda stream, data_dir, output_dir: job(
        SearchLog(stream, read_table(stream.sparkSession, data_dir, "amenities")),
        output_dir,
    )


@pytest.mark.parametrize("key", [["key"], []])
def test_compaction_limits_directory_count_across_many_versions(spark, tmp_path, key):
    table = KeyedTable(spark, str(tmp_path), key, lookup=["key"])
    written_rows = []

    def get_expected_rows(rows):
        return sorted(dict(rows).items() if key else rows)

    assert table.read() is None
    for version in range(42):
        table.upsert(
            spark.sql(f"SELECT {version * version % 23} AS key, {version} AS value"),
            version,
        )
        written_rows.append((version * version % 23, version))
    assert len(list(tmp_path.iterdir())) <= 16
    uncommitted_dir = tmp_path / "versions-0000000042-0000000042"
    spark.sql("SELECT 0 AS key, -1 AS value, 42L AS _version").write.parquet(
        str(uncommitted_dir)
    )
    (uncommitted_dir / "_SUCCESS").unlink()
    assert sorted(table.read().collect()) == get_expected_rows(written_rows)
    assert sorted(table.read(before=40).collect()) == get_expected_rows(
        written_rows[:40]
    )
    with pytest.raises(ValueError, match="has been merged"):
        table.read(before=5)

    # A lookup prunes partitions that hold none of its keys, so corrupting them must not affect the result.
    lookup_keys_df = spark.sql("SELECT 4 AS key")
    target_partition = lookup_keys_df.selectExpr(
        "'_part=' || pmod(xxhash64(string(key)), 32)"
    ).first()[0]
    for file in tmp_path.glob("*/_part=*/*.parquet"):
        if file.parent.name != target_partition:
            file.write_bytes(b"lost")
    assert sorted(table.read(keys=lookup_keys_df).collect()) == [
        row for row in get_expected_rows(written_rows) if row[0] == 4
    ]


def test_compaction_cascades_and_preserves_directories_from_previous_run(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "_MERGED_AT_ONCE", 2)
    previous_run_table, table = (
        KeyedTable(spark, str(tmp_path), lookup=["key"]) for _ in range(2)
    )
    for version in range(10):
        df = spark.sql(
            f"SELECT nullif({version % 3}, 0) AS key, {version} AS value WHERE {version} NOT IN (2, 3)"
        )
        (table if version else previous_run_table).upsert(df, version)
    assert {"versions-0000000000-0000000000", "versions-0000000000-0000000007"} <= set(
        os.listdir(tmp_path)
    )
    assert sorted(row.value for row in table.read().collect()) == [0, 1, *range(4, 10)]
    assert sorted(
        row.value
        for row in table.read(keys=spark.sql("SELECT int(NULL) AS key")).collect()
    ) == [0, 6, 9]


def test_vocabulary_extension_is_incremental_and_idempotent(spark, odd_dir, tmp_path):
    log = read_search_log(spark, odd_dir)
    store = VocabularyStore(spark, str(tmp_path))
    store.start(with_token_index(build_vocabulary(log.train)))
    for date_condition in ("= '2021-07-24'", "= '2021-07-24'", "> '2021-07-24'"):
        store.extend(
            cast_model_inputs(log.validation_clicks).where(
                f"event_date {date_condition}"
            )
        )
    assert_same_rows(
        store.read(), run_duckdb_sql(maintenance_sql.VOCABULARY_EXTEND, odd_dir)
    )
    store.start(with_token_index(build_vocabulary(log.train)))
    with pytest.raises(ValueError, match="another vocabulary"):
        store.start(with_token_index(build_vocabulary(log.validation)))


def test_merge_accumulates_deliveries_and_skips_duplicate_files(
    spark, tiny_dir, tmp_path
):
    lines = pq.read_table(Path(tiny_dir, "search_log_lines.parquet"))
    first, second = lines[:10], lines[10:20]
    third = (
        lines[20:]
        .set_column(0, "file_name", pa.repeat("another.tsv", len(lines) - 20))
        .cast(lines.schema)
    )
    for i, delivery in enumerate(
        [first, second, second, pa.concat_tables([first, third])]
    ):
        input_dir = tmp_path / str(i)
        input_dir.mkdir()
        for table in ("search_log.parquet", "amenities.parquet"):
            (input_dir / table).symlink_to(Path(tiny_dir, table))
        pq.write_table(delivery, input_dir / "search_log_lines.parquet")
        merged_df = maintenance.late_delivery_merge(
            spark, str(input_dir), f"{tmp_path}/out"
        ).drop("outcome")
    assert_same_rows(
        merged_df,
        run_duckdb_sql(maintenance_sql.LATE_DELIVERY_MERGE, tiny_dir).drop_columns(
            "outcome"
        ),
    )


def test_merge_retry_after_interruption_is_idempotent(spark, tmp_path, monkeypatch):
    store = CatalogStore(spark, str(tmp_path))
    store.merge(make_search_log(spark, SAMPLE_SEARCHES, SAMPLE_AMENITIES), "first")
    snapshot = store.read().toArrow()
    late_log = make_search_log(
        spark,
        [
            search(
                1,
                "2021-07-02",
                make_impression_record(1, 101),
                make_impression_record(2, 104),
                make_impression_record(3, ""),
            )
        ],
        SAMPLE_AMENITIES,
    )

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store._receipts, "upsert", raise_interrupted)
        store.merge(late_log, "late/1")
    assert_same_rows(store.read(), snapshot)
    store.merge(late_log, "late/1")
    store.merge(late_log, "late/1")
    with pytest.raises(ValueError, match="other searches"):
        store.merge(late_log, "first")
    assert sorted(
        store.read_with_outcome().select(PROPERTY_ID, "train_rows", "outcome").collect()
    ) == [
        ("101", 3, "unchanged"),
        ("102", 0, "unchanged"),
        ("103", 1, "unchanged"),
        ("104", 1, "updated"),
        ("106", 0, "unchanged"),
        ("MISSING", 1, "inserted"),
    ]

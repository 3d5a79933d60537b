"""Synthetic test documents: random text and the edge-case rows that every operator must handle."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

_SYLLABLES = "ka lo mi ne su ta ré vo xi zu ber ön".split()
# Columns that no operator reads, named to collide with the operators' internal columns.
COLLIDING_COLUMNS = "_salt key part digest keep_id group_size statistics score spans shard slot text_hash count docs a.b".split()


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def mutate_text(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1) + "q"
    return " ".join(words)


def make_documents_df(spark, rows, partitions=3):
    """Build a DataFrame from ``(doc_id, text)`` pairs, or texts numbered from 0, with ``COLLIDING_COLUMNS`` first."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    columns = {
        name: pa.array([name] * len(rows), pa.string()) for name in COLLIDING_COLUMNS
    }
    columns["doc_id"] = pa.array([doc_id for doc_id, _ in rows], pa.int64())
    columns["text"] = pa.array([text for _, text in rows], pa.string())
    return spark.createDataFrame(pa.table(columns)).repartition(partitions)


def make_edge_case_id_rows(text: str, other_text: str) -> list[tuple]:
    """Return rows with ``text`` under a unique id, in a duplicated row, under a null id and under an id shared with ``other_text``."""
    return [(1, text), (2, text), (2, text), (None, text), (3, text), (3, other_text)]


def read_texts_by_id(data_dir: str, table_name: str = "documents") -> dict:
    rows = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(rows.column(0).to_pylist(), rows["text"].to_pylist()))


def collect_by_id(rows) -> dict:
    """Collect a DataFrame into a dict mapping its first column, which must be unique, to the remaining columns."""
    collected = rows.collect()
    rows_by_id = {row[0]: tuple(row[1:]) for row in collected}
    assert len(rows_by_id) == len(collected)
    return rows_by_id


def collect_sorted(rows) -> list[tuple]:
    return sorted(
        (tuple(row) for row in (rows if isinstance(rows, list) else rows.collect())),
        key=repr,
    )

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from staymatch.cluster import BROADCAST_BYTES
from staymatch.llm import jobs
from staymatch.llm.decontamination import flag_contamination, decontaminate
from staymatch.llm.kernels.simhash import HammingIndex, ItemIndex, SimilarityOptions
from staymatch.llm.kernels.text import Ragged
from tests.llm.samples import (
    collect_by_id,
    make_documents_df,
    mutate_text,
    collect_sorted,
    generate_text,
    read_texts_by_id,
    make_edge_case_id_rows,
)


def make_shingles(text):
    words = re.findall(rb"[a-z0-9\x80-\xff]+", text.encode().lower())
    return list(zip(*(words[offset:] for offset in range(5))))


def total_shingle_weight(counts):
    return sum(
        count * sum(min(len(word), 16) for word in shingle)
        for shingle, count in counts.items()
    )


def max_window_similarity(text, item):
    text_shingles = make_shingles(text)
    item_counts = Counter(make_shingles(item))
    windows = (
        Counter(text_shingles[start : start + item_counts.total()])
        for start in range(max(len(text_shingles) - item_counts.total() + 1, 1))
    )
    return (
        max(
            total_shingle_weight(window & item_counts)
            / total_shingle_weight(window | item_counts)
            for window in windows
        )
        if item_counts.keys() & text_shingles
        else 0
    )


def make_benchmark_df(spark, items):
    return spark.createDataFrame(list(items), "item_id long, text string")


@pytest.mark.parametrize("radius", [0, 7, 15, 23])
def test_hamming_index_finds_all_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 1 << 64, 300, np.uint64)
    queries = fingerprints ^ np.packbits(
        rng.random((300, 64)) < rng.random((300, 1)) / 2
    ).view(np.uint64)
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert sorted(zip(*HammingIndex(fingerprints, radius).near(queries))) == sorted(
        zip(*expected)
    )


@pytest.mark.parametrize("radius, least_recall", [(64, 1), (15, 0.95)])
def test_search_matches_brute_force_on_edited_and_truncated_items(radius, least_recall):
    rng = random.Random(0)
    items = [generate_text(rng, rng.randint(5, 130)) for _ in range(25)] + [
        "echo " * 20
    ]
    texts = [
        f"{generate_text(rng, rng.randint(0, 20))} {mutate_text(rng, item, rng.randint(0, 2))[rng.randint(0, 20) :]}"
        for item in items * 6
    ] + [item[12:] for item in items]
    similarities = {
        (row, item): max_window_similarity(texts[row], items[item])
        for row in range(len(texts))
        for item in range(26)
    }
    expected = {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }

    index = ItemIndex(
        Ragged.of_texts(pa.array(items)), SimilarityOptions(radius=radius)
    )
    actual = {
        passage[:2]: passage.similarity
        for passage in index.search(Ragged.of_texts(pa.array(texts)))
    }
    assert all(
        0.8 <= similarity <= expected[pair] for pair, similarity in actual.items()
    )
    assert len(actual.items() & expected.items()) >= least_recall * len(expected) > 50


@pytest.mark.parametrize("limit", [3000, 1 << 20])
def test_handles_edge_cases_with_and_without_benchmark_splitting(
    spark, configure, limit
):
    configure(BROADCAST_BYTES, limit)
    rng = random.Random(1)
    first_item = generate_text(rng, 30)
    second_item = "what is the sum of two and two"
    filler = generate_text(rng, 200_000)
    items = [
        (1, first_item),
        (1, first_item),
        (2, first_item),
        (None, second_item),
        (4, None),
        (5, ""),
        (6, "too few words"),
    ]
    texts = [
        None,
        "",
        "too few words",
        f"é {first_item} tail",
        f'{filler} "WHAT is the sum, of two and two?"',
        filler,
    ]
    texts += [first_item[:80], first_item[80:], f"{second_item} " * 5000]
    actual = collect_by_id(
        flag_contamination(
            make_documents_df(spark, texts), make_benchmark_df(spark, items)
        )
    )

    first_end = 3 + len(first_item.encode())
    second_start = len(filler.encode()) + 2
    assert actual == dict.fromkeys(range(9), (False, 0, [])) | {
        3: (True, 2, [(1, 1.0, 3, first_end), (2, 1.0, 3, first_end)]),
        4: (True, 1, [(None, 1.0, second_start, second_start + len(second_item) + 1)]),
        8: (True, 1, [(None, 1.0, 0, len(second_item))]),
    }


def test_flags_each_row_by_text_regardless_of_id(spark):
    item = "one two three four five six"
    docs = make_documents_df(
        spark, [*make_edge_case_id_rows(item, "clean"), (None, None)]
    )
    benchmark = make_benchmark_df(spark, [(0, item)])
    clean_docs = decontaminate(docs, benchmark)
    assert clean_docs.columns == docs.columns and collect_sorted(
        clean_docs.select("doc_id", "text")
    ) == [(3, "clean"), (None, None)]
    assert collect_sorted(
        flag_contamination(docs, benchmark).drop("n_items", "passages")
    ) == collect_sorted(
        [
            (1, True),
            (2, True),
            (2, True),
            (None, True),
            (3, True),
            (3, False),
            (None, False),
        ]
    )


def test_handles_empty_inputs(spark):
    assert (
        decontaminate(
            make_documents_df(spark, ["a b c d e f"]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )
    assert flag_contamination(
        make_documents_df(spark, []), make_benchmark_df(spark, [(0, "a b c d e f")])
    ).isEmpty()


def test_job_flags_exactly_the_documents_containing_benchmark_items(spark, data_dir):
    items = read_texts_by_id(data_dir, "benchmark")
    expected = {
        doc_id: ([item_id for item_id in items if items[item_id] in text],)
        for doc_id, text in read_texts_by_id(data_dir).items()
    }
    assert (
        collect_by_id(
            jobs.benchmark_contamination(spark, data_dir).select(
                "doc_id", "passages.item_id"
            )
        )
        == expected
    )

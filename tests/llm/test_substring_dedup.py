import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staymatch.llm import jobs
from staymatch.llm.kernels import suffixes
from staymatch.llm.substring_dedup import remove_repeated_substrings
from tests.llm.samples import (
    collect_by_id,
    make_documents_df,
    mutate_text,
    collect_sorted,
    generate_text,
    read_texts_by_id,
    make_edge_case_id_rows,
)


def brute_force_substring_dedup(texts, length):
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    window_counts = Counter(
        data[i : i + length]
        for data in encoded.values()
        for i in range(len(data) - length + 1)
    )
    results = {}
    for doc_id, data in encoded.items():
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if window_counts[data[i : i + length]] > 1:
                duplicate_mask[i : i + length] = b"\1" * length
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id] = (
            deduplicated,
            sum(duplicate_mask),
            [run.span() for run in re.finditer(b"\1+", duplicate_mask)],
        )
    return results


@settings(max_examples=60, deadline=None, database=None)
@given(seed=st.integers(0, 10_000), count=st.integers(1, 60), letters=st.integers(1, 3))
def test_suffixes_sort_in_byte_order(seed, count, letters):
    assert_sorts_suffixes(np.random.default_rng(seed), count, letters, suffixes.MODULUS)


def test_suffix_sort_retries_on_hash_collision(monkeypatch):
    bases, original_class = [], suffixes.PrefixHashes
    monkeypatch.setattr(
        suffixes,
        "PrefixHashes",
        lambda *args: bases.append(args[1]) or original_class(*args),
    )
    for seed in range(10):
        assert_sorts_suffixes(np.random.default_rng(seed), 30, 2, modulus=101)
    assert len(bases) > 10


def assert_sorts_suffixes(rng, count, alphabet_size, modulus):
    data = rng.integers(0, alphabet_size, 200).astype(np.uint8)
    groups = np.sort(rng.integers(0, 3, count))
    starts = rng.integers(0, 171, count)
    sizes = rng.integers(0, 31, count)
    order, lcp_lengths = suffixes.Suffixes(data, starts, sizes, groups).sort(modulus)
    actual = [
        bytes([groups[i]]) + data[starts[i] : starts[i] + sizes[i]].tobytes()
        for i in order
    ]
    assert sorted(order) == list(range(count)) and actual == sorted(actual)
    assert lcp_lengths.tolist() == [
        len(os.path.commonprefix(pair)) - 1 for pair in zip([b"", *actual], actual)
    ]


def test_edge_case_texts_match_brute_force(spark):
    rng = random.Random(0)
    passage = generate_text(rng, 200).encode("ascii", "ignore").decode()
    long_text = generate_text(rng, 40_000)
    texts = [
        None,
        "",
        "short",
        "short",
        "a" * 400,
        "b" * 401,
        "é" * 3000,
        "ab" * 150 + "c" + "ab" * 150,
        "\0" * 900,
    ]
    texts += [
        f"<{passage[:399]}>",
        f"[{passage[:399]}]",
        f"({passage[500:900]})",
        passage[500:900],
    ]
    texts += [
        passage[100:300],
        passage[300:520],
        long_text,
        mutate_text(rng, long_text, 400),
        long_text[65_000:66_000] * 2,
    ]
    texts += [
        " ".join([word] * rng.randint(50, 150)) + " end"
        for word in ("the", "the", "of", "whatever")
    ]
    result_df = remove_repeated_substrings(make_documents_df(spark, texts))
    assert collect_by_id(result_df) == brute_force_substring_dedup(
        dict(enumerate(texts)), 400
    )


@pytest.mark.parametrize("length, part_rows", [(400, 8), (12, 30), (1, 200)])
def test_skewed_anchors_are_split_without_missing_duplicates(spark, length, part_rows):
    rng = random.Random(length)
    common = generate_text(rng, 50)
    contexts = [generate_text(rng, 12) for _ in range(14)]
    texts = [
        f"{rng.choice(contexts)} {common} {rng.choice(contexts)}" for _ in range(60)
    ] + [generate_text(rng, 90)] * 40
    texts += ["".join(rng.choices("ab", k=300)) for _ in range(8)] + ["?"]
    result_df = remove_repeated_substrings(
        make_documents_df(spark, texts), length, part_rows
    )
    assert collect_by_id(result_df) == brute_force_substring_dedup(
        dict(enumerate(texts)), length
    )


def test_duplicate_rows_count_once_and_null_or_conflicting_ids_pass_through(spark):
    docs_df = make_documents_df(
        spark,
        [
            *make_edge_case_id_rows("repeated", "distinct"),
            (4, "just once"),
            (4, "just once"),
        ],
    )
    assert collect_sorted(
        remove_repeated_substrings(docs_df, 5).selectExpr("doc_id", "string(kept)")
    ) == collect_sorted(
        [
            (1, ""),
            (2, ""),
            (None, "repeated"),
            (3, "repeated"),
            (3, "distinct"),
            (4, "just once"),
        ]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(make_documents_df(spark, [])).isEmpty()


def test_dedup_job_matches_brute_force(spark, tiny_dir):
    expected = {
        doc_id: (
            len(deduplicated) + num_removed,
            num_removed,
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, (deduplicated, num_removed, spans) in brute_force_substring_dedup(
            read_texts_by_id(tiny_dir), 400
        ).items()
    }
    assert collect_by_id(jobs.deduplicated_substrings(spark, tiny_dir)) == expected


def test_output_text_omits_duplicate_passages_and_replaces_partial_utf8_characters(
    spark, tmp_path
):
    # Synthetic texts. é and è share their first UTF-8 byte, which is removed with the preceding passage.
    shared, unique = (
        " ".join(f"{prefix}{i}" for i in range(60)) for prefix in ("shared", "single")
    )
    texts = [f"<{shared}>", f"[{shared}é", f"({shared}è", unique, None]
    make_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    expected = {
        doc_id: (
            len(deduplicated) + num_removed,
            num_removed,
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
            text,
        )
        for (doc_id, (deduplicated, num_removed, spans)), text in zip(
            brute_force_substring_dedup(dict(enumerate(texts)), 400).items(),
            ["<>", "[\ufffd", "(\ufffd", unique, ""],
        )
    }
    assert collect_by_id(jobs.texts_without_repeats(spark, str(tmp_path))) == expected

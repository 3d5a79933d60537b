import random
import re

import pytest

from staymatch.llm import jobs
from staymatch.llm.line_dedup import remove_repeated_line_runs
from tests.llm.samples import (
    collect_by_id,
    make_documents_df,
    collect_sorted,
    read_texts_by_id,
    make_edge_case_id_rows,
)


def brute_force_line_dedup(texts, run_lines):
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        lines = [line for line in re.finditer(rb"([^\n]*?)\r?(\n|\Z)", data) if line[1]]
        removal_mask = bytearray(len(data))
        # Runs of run_lines + 1 lines overlap even when run_lines is 1, so together they cover every longer run.
        runs = (
            lines[start : start + size]
            for size in (run_lines, run_lines + 1)
            for start in range(len(lines) - size + 1)
        )
        for run in runs:
            if (content := tuple(line[1] for line in run)) in seen:
                removal_mask[run[0].start() : run[-1].end()] = b"\1" * (
                    run[-1].end() - run[0].start()
                )
            seen.add(content)
        deduplicated = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[doc_id] = (
            deduplicated.decode(),
            sum(removal_mask),
            [run.span() for run in re.finditer(b"\1+", removal_mask)],
        )
    return results


def test_removes_later_duplicate_runs_and_keeps_short_runs(spark):
    texts = [
        "a\nb\nc\nd",
        "x\r\na\r\n\r\nb\r\nc\r\nd\r\n\r\ny",
        "a\nb\nz\nc\nd",
        "r\nr\nr\nr\nr",
        None,
        "",
        "\n\n\n\n",
    ]
    actual = remove_repeated_line_runs(make_documents_df(spark, texts)).select(
        "doc_id", "text"
    )
    assert [text for _, text in sorted(actual.collect())] == [
        texts[0],
        "x\r\n\r\ny",
        texts[2],
        "r\n",
        "",
        "",
        texts[6],
    ]


@pytest.mark.parametrize("run_lines, gram_lines", [(1, 1), (3, 2), (7, 2)])
def test_finds_all_duplicate_runs_regardless_of_fingerprint_settings(
    spark, run_lines, gram_lines
):
    rng = random.Random(run_lines)
    texts = [
        "\n".join(rng.choices(["é", "b", "c\r", "c", ""], k=rng.randrange(40)))
        for _ in range(150)
    ]
    texts += [texts[3]] * 80 + ["\n".join(str(i % 40_000) for i in range(100_000))]
    actual = remove_repeated_line_runs(
        make_documents_df(spark, texts), run_lines, gram_lines
    )
    assert collect_by_id(actual) == brute_force_line_dedup(
        dict(enumerate(texts)), run_lines
    )


def test_counts_duplicate_rows_once_and_leaves_null_or_conflicting_ids_unchanged(spark):
    actual = remove_repeated_line_runs(
        make_documents_df(spark, make_edge_case_id_rows("a\nb\nc", "d"))
    ).select("doc_id", "text")
    assert collect_sorted(actual) == collect_sorted(
        [(1, "a\nb\nc"), (2, ""), (None, "a\nb\nc"), (3, "a\nb\nc"), (3, "d")]
    )


def test_handles_empty_input(spark):
    assert remove_repeated_line_runs(make_documents_df(spark, [])).isEmpty()


def test_job_removes_duplicate_runs_of_one_or_two_lines(spark, tmp_path):
    texts = ["a\nb\nc", "b", "x\na\nb\ny", "only", "only\r\nz", "r\ns\nr"]
    make_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (texts[0], 0, 0),
        ("", 1, 1),
        ("x\ny", 4, 1),
        ("only", 0, 0),
        ("z", 6, 1),
        ("r\ns\n", 1, 1),
    ]
    assert collect_by_id(jobs.deduplicated_lines(spark, str(tmp_path))) == dict(
        enumerate(expected)
    )


def test_job_removes_empty_lines_only_inside_duplicate_runs(spark, tmp_path):
    texts = ["a\nb\nc", "a\n\nb\r\n\r\nc", "x\n\na\n\nb\n\ny", "c\n\na"]
    make_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [(texts[0], 0, 0), ("", 9, 1), ("x\n\n\ny", 5, 1), ("\n", 3, 2)]
    assert collect_by_id(jobs.deduplicated_lines(spark, str(tmp_path))) == dict(
        enumerate(expected)
    )


def test_job_matches_brute_force(spark, data_dir):
    expected = {
        doc_id: (text, removed_bytes, len(spans))
        for doc_id, (text, removed_bytes, spans) in brute_force_line_dedup(
            read_texts_by_id(data_dir), 1
        ).items()
    }
    assert collect_by_id(jobs.deduplicated_lines(spark, data_dir)) == expected

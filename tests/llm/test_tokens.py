import os
import random
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from staymatch.llm import jobs
from staymatch.llm.__main__ import main
from staymatch.llm.kernels.pieces import Frontier
from staymatch.llm.kernels.segmentation import (
    dictionary_encode_words,
    count_tokens_with_trie,
)
from staymatch.llm.kernels.text import Ragged
from staymatch.llm.sentence_pieces import encode_documents, parse_model
from staymatch.llm.token_counts import count_document_tokens, token_totals
from tests.llm.samples import (
    collect_by_id,
    make_documents_df,
    collect_sorted,
    generate_text,
    read_texts_by_id,
    make_edge_case_id_rows,
)

FRAGMENTS = [" ", "  ", " " * 17, "a", "aaa", "the", "ing", "tion", "=", "====", "-"]
FRAGMENTS += ["é", "😀", "中文", "\n", "\0", "12", "<s>"]
TEXTS = st.lists(
    st.sampled_from(FRAGMENTS)
    | st.text(st.characters(codec="utf-8", exclude_characters="▁"), max_size=3)
)


def load_model_proto():
    return ModelProto.FromString(
        Path(os.environ["TOKENIZER_DIR"], jobs.MODEL_FILE).read_bytes()
    )


@cache
def both_implementations(kind):
    model = load_model_proto()
    if kind == "unigram":
        # Synthetic scores in steps of 0.25, so sums are exact in SentencePiece's float32 and often tie.
        model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
        for piece_id, piece in enumerate(model.pieces):
            piece.score = -3 - piece_id % 23 / 4 if piece.type == piece.NORMAL else 0
    return parse_model(model.SerializeToString()), SentencePieceProcessor(
        model_proto=model.SerializeToString()
    )


@pytest.fixture(scope="module")
def tokenizer(spark):
    return jobs.load_tokenizer(spark)


def assert_matches_reference_tokenizer(kind, texts):
    vocabulary, reference = both_implementations(kind)
    column = pa.array(texts, pa.string())
    expected = reference.encode(texts)
    ids = vocabulary.encode(column)
    assert ids.to_pylist() == expected
    assert vocabulary.decode(ids).cast(pa.string()).to_pylist() == texts
    ((words, (word_indices, offsets)),) = dictionary_encode_words(
        column, vocabulary.pieces, dummy_prefix=True
    )
    assert Ragged(
        count_tokens_with_trie(words, vocabulary.pieces)[word_indices], offsets
    ).sums().tolist() == [*map(len, expected)]


@pytest.mark.parametrize("kind", ["bpe", "unigram"])
@settings(max_examples=60, deadline=None, database=None)
@given(texts=st.lists(TEXTS.map("".join), min_size=1, max_size=30))
@example(texts=[""])
def test_ids_counts_and_decoding_match_sentencepiece(kind, texts):
    assert_matches_reference_tokenizer(kind, texts)


@pytest.mark.parametrize("kind", ["bpe", "unigram"])
def test_long_character_runs_match_sentencepiece(kind):
    rng = random.Random(0)
    runs = [
        pattern * count
        for pattern in ("a", " ", "=", "ab", "-=", "the")
        for count in (*range(1, 40), 150, 701)
    ]
    assert_matches_reference_tokenizer(
        kind, [*runs, "".join(rng.choices("ACGT", k=40_000)), "x" * 200_001, "😀" * 600]
    )


def test_trie_scores_each_shared_prefix_once(monkeypatch):
    scored_counts = []
    original_extended = Frontier.extended
    monkeypatch.setattr(
        Frontier,
        "extended",
        lambda *args: scored_counts.append(len(args[2])) or original_extended(*args),
    )
    words = ["international", "internet", "inter", "in", "out"]
    count_tokens_with_trie(
        pa.array(words, pa.binary()), both_implementations("bpe")[0].pieces
    )
    assert sum(scored_counts) == len(
        {word[: i + 1] for word in words for i in range(len(word))}
    )


def test_edge_case_rows_round_trip_with_consistent_token_counts(spark, tokenizer):
    rows = [
        *make_edge_case_id_rows(" Hello  world ", "a▁b ▁"),
        (4, None),
        (5, ""),
        (6, generate_text(random.Random(0), 300_000)),
    ]
    docs_df = make_documents_df(spark, rows)
    reference = both_implementations("bpe")[1]
    encoded = encode_documents(docs_df, tokenizer).collect()
    assert len(encoded) == len(rows) and all(
        row.round_trip and row.n_tokens == len(row.token_ids) for row in encoded
    )
    expected = [
        (doc_id, reference.encode(text or "")) for doc_id, text in rows if doc_id != 3
    ]
    assert collect_sorted(
        [row[:2] for row in encoded if row.doc_id != 3]
    ) == collect_sorted(expected)
    column_encoded_df = docs_df.select("doc_id", tokenizer.encode(col("text")))
    assert collect_sorted(column_encoded_df) == collect_sorted(
        [row[:2] for row in encoded]
    )
    counts_df = count_document_tokens(docs_df, tokenizer).select("doc_id", "n_tokens")
    assert collect_sorted(counts_df) == collect_sorted(
        [(row.doc_id, row.n_tokens) for row in encoded]
    )


def test_decode_handles_null_special_and_invalid_ids(spark, tokenizer):
    hello_ids = both_implementations("bpe")[1].encode("Hello")
    id_lists = [
        None,
        [],
        [1, *hello_ids, 2],
        [*hello_ids, 0, 32_000, -1, None],
        [*hello_ids, 3 + 0xFF],
    ]
    df = spark.createDataFrame(enumerate(id_lists), "id int, ids array<int>").sort("id")
    decoded = [text for (text,) in df.select(tokenizer.decode(col("ids"))).collect()]
    assert decoded == ["", "", "Hello", "Hello" + " ⁇ " * 4, "Hello\ufffd"]


def test_token_totals_for_grouped_and_empty_input(spark, tokenizer):
    docs_df = spark.createDataFrame(
        [("a", "the the"), ("a", None), (None, "the")], "source string, text string"
    )
    assert collect_by_id(token_totals(docs_df, tokenizer, ["source"])) == {
        "a": (2, 7, 2),
        None: (1, 3, 1),
    }
    assert token_totals(make_documents_df(spark, []), tokenizer).collect() == [
        (0, 0, 0)
    ]
    assert encode_documents(make_documents_df(spark, []), tokenizer).isEmpty()


def test_parse_model_rejects_lossy_normalization():
    model = load_model_proto()
    model.normalizer_spec.remove_extra_whitespaces = True
    with pytest.raises(ValueError, match="normalises text"):
        parse_model(model.SerializeToString())


def test_tokenization_jobs_match_sentencepiece(spark, data_dir, tmp_path):
    texts = read_texts_by_id(data_dir)
    expected = dict(
        zip(texts, both_implementations("bpe")[1].encode(list(texts.values())))
    )
    encoded = collect_by_id(jobs.encoded_documents(spark, data_dir))
    assert encoded == {
        doc_id: (ids, len(ids), True) for doc_id, ids in expected.items()
    }
    main(["document_token_counts", data_dir, f"{tmp_path}/counts"])
    counts_df = spark.read.parquet(f"{tmp_path}/counts").select("doc_id", "n_tokens")
    assert collect_by_id(counts_df) == {
        doc_id: (len(ids),) for doc_id, ids in expected.items()
    }

"""Encode text to SentencePiece token IDs with batched Viterbi search, and decode token IDs back to text."""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from staymatch.llm.corpus import select_id_and_text
from staymatch.llm.kernels.pieces import PieceTable
from staymatch.llm.kernels.segmentation import dictionary_encode_words, viterbi
from staymatch.llm.kernels.text import (
    Ragged,
    sizes_to_offsets,
    value_lengths,
    slice_by_size,
)
from staymatch.sources import files

_WORDS_PER_CHUNK = 1 << 17


class Vocabulary(NamedTuple):
    """Model data used on executors. ``ids`` maps ``pieces`` to token IDs, and ``surfaces`` maps token IDs to bytes."""

    pieces: PieceTable
    ids: np.ndarray
    byte_ids: np.ndarray
    surfaces: pa.Array
    unknown_id: int
    dummy_prefix: bool

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token IDs."""
        return pa.concat_arrays(list(self.encoded_blocks(texts)))

    def encoded_blocks(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Yield the same token ID lists as ``encode``, in small blocks."""
        for unique_words, (word_indices, offsets) in dictionary_encode_words(
            texts, self.pieces, self.dummy_prefix
        ):
            order = np.argsort(value_lengths(unique_words), kind="stable")
            blocks = [
                unique_words.take(order[chunk])
                for chunk in slice_by_size(value_lengths(unique_words)[order])
            ] or [unique_words]
            tokens_by_word = pa.concat_arrays([*map(self._encode_words, blocks)]).take(
                np.argsort(order)
            )
            for row_slice in slice_by_size(np.diff(offsets), _WORDS_PER_CHUNK):
                boundaries = offsets[row_slice.start : row_slice.stop + 1]
                tokens = tokens_by_word.take(
                    word_indices[boundaries[0] : boundaries[-1]]
                )
                yield pa.ListArray.from_arrays(
                    tokens.offsets.take(boundaries - boundaries[0]), tokens.values
                )

    def _encode_words(self, column: pa.Array) -> pa.Array:
        words = Ragged.of_texts(column)
        piece_idx = viterbi(words, self.pieces)
        ids = np.where(
            piece_idx == self.pieces.unknown,
            self.byte_ids[words.values],
            self.ids.take(piece_idx, mode="clip"),
        )
        return Ragged(ids, words.offsets).where(piece_idx >= 0).to_lists()

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token IDs to bytes."""
        decoded = []
        for row_slice in slice_by_size(value_lengths(id_lists)):
            ids = id_lists[row_slice].flatten().fill_null(-1).to_numpy()
            valid_ids = np.where(
                (ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown_id
            )
            data, token_offsets = Ragged.of_texts(self.surfaces.take(valid_ids))
            offsets = token_offsets[
                sizes_to_offsets(value_lengths(id_lists[row_slice]))
            ]
            has_prefix = (np.diff(offsets) > 0) & self.dummy_prefix
            has_prefix[has_prefix] = data[offsets[:-1][has_prefix]] == ord(" ")
            decoded.append(
                Ragged(
                    np.delete(data, offsets[:-1][has_prefix]),
                    offsets - sizes_to_offsets(has_prefix),
                ).to_binary()
            )
        return pa.concat_arrays(decoded)


def parse_model(model_bytes: bytes) -> Vocabulary:
    """Parse a serialized unigram or BPE model. The model must use byte fallback and must not normalize text."""
    model = ModelProto.FromString(model_bytes)
    piece_types = ModelProto.SentencePiece
    trainer_spec = model.trainer_spec
    normalizer_spec = model.normalizer_spec
    unsupported = {
        "is neither unigram nor BPE": trainer_spec.model_type
        not in (trainer_spec.UNIGRAM, trainer_spec.BPE),
        "has no byte fallback": not trainer_spec.byte_fallback,
        "normalises text": normalizer_spec.precompiled_charsmap
        or normalizer_spec.remove_extra_whitespaces,
        "puts spaces at the ends of pieces": trainer_spec.treat_whitespace_as_suffix,
        "has user-defined or unused pieces": any(
            p.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for p in model.pieces
        ),
    }
    if reasons := [reason for reason, applies in unsupported.items() if applies]:
        raise ValueError(f"The model {' and '.join(reasons)}")

    surfaces = []
    ids = []
    byte_ids = np.zeros(256, np.int32)
    for token_id, piece in enumerate(model.pieces):
        if piece.type == piece_types.NORMAL:
            surfaces.append(
                piece.piece.replace("\N{LOWER ONE EIGHTH BLOCK}", " ").encode()
            )
            ids.append(token_id)
        elif piece.type == piece_types.BYTE:
            surfaces.append(bytes([int(piece.piece.strip("<>"), 16)]))
            byte_ids[surfaces[-1][0]] = token_id
        else:
            surfaces.append(
                trainer_spec.unk_surface.encode()
                if piece.type == piece_types.UNKNOWN
                else b""
            )
    piece_texts = [surfaces[token_id].decode() for token_id in ids]
    scores = [model.pieces[token_id].score for token_id in ids]
    return Vocabulary(
        PieceTable(
            piece_texts, scores, merged=trainer_spec.model_type == trainer_spec.BPE
        ),
        np.array(ids, np.int32),
        byte_ids,
        pa.array(surfaces, pa.large_binary()),
        trainer_spec.unk_id,
        normalizer_spec.add_dummy_prefix,
    )


class Tokenizer:
    """A SentencePiece tokenizer loaded from any Spark-supported file system and broadcast to the executors.

    Token IDs match the ``sentencepiece`` library, except that a literal U+2581 is encoded with byte fallback rather
    than as a space, so that every text round-trips. The broadcast size depends only on the model.
    """

    def __init__(self, spark: SparkSession, model_path: str):
        self.shared = spark.sparkContext.broadcast(
            parse_model(files.read_bytes(spark, model_path))
        )

    def encode(self, text: Column) -> Column:
        """Encode the full text as token IDs, without BOS or EOS tokens. Null or empty text gives an empty array."""
        broadcast_vocab = self.shared

        @arrow_udf("array<int>")
        def encode_pieces(texts: pa.Array) -> pa.Array:
            return broadcast_vocab.value.encode(texts)

        return encode_pieces(text)

    def decode(self, ids: Column) -> Column:
        """Decode an array of token IDs to text. A null array gives an empty string.

        Control tokens are dropped, null and out-of-vocabulary IDs decode as the model's unknown token, and
        invalid UTF-8 is replaced with U+FFFD.
        """
        broadcast_vocab = self.shared

        @arrow_udf("binary")
        def decode_pieces(id_lists: pa.Array) -> pa.Array:
            return broadcast_vocab.value.decode(id_lists)

        return make_valid_utf8(decode_pieces(ids).cast("string"))


def encode_documents(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize every row without a shuffle, returning ``doc_id``, ``token_ids``, ``n_tokens`` and ``round_trip``.

    ``round_trip`` is true if the token IDs decode to the original text. Null text is treated as empty.
    """
    schema = "doc_id bigint, token_ids array<int>, n_tokens bigint, round_trip boolean"
    return select_id_and_text(docs).mapInArrow(
        partial(_encode_and_decode, shared=tokenizer.shared), schema
    )


def _encode_and_decode(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Encode and decode small blocks in one Python worker, so that a task holds only its input batch in memory."""
    vocabulary = shared.value
    for batch in batches:
        for ids in vocabulary.encoded_blocks(batch["text"]):
            rows, batch = batch[: len(ids)], batch[len(ids) :]
            round_trip_ok = pc.equal(
                vocabulary.decode(ids), rows["text"].cast(pa.binary())
            )
            columns = [
                rows["doc_id"],
                ids,
                value_lengths(ids).astype(np.int64),
                round_trip_ok,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "token_ids", "n_tokens", "round_trip"]
            )
    pa.default_memory_pool().release_unused()

"""Count corpus tokens without materializing token IDs, for planning training budgets and data mixtures."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from staymatch.functions.sql import aggregate, quoted
from staymatch.llm.kernels.segmentation import (
    dictionary_encode_words,
    count_tokens_with_trie,
)
from staymatch.llm.kernels.text import Ragged
from staymatch.llm.sentence_pieces import Tokenizer


def token_count(text: Column, tokenizer: Tokenizer) -> Column:
    """Count the tokens that ``tokenizer.encode`` would produce for the full text. Null or empty text counts as 0.

    Each task builds a trie of the distinct words in its texts, so the forward score and token count of a shared
    prefix are computed only once. A text's token count is the sum of the counts at its words' terminal nodes.
    """
    broadcast_vocab = tokenizer.shared

    @arrow_udf("bigint")
    def count_tokens(texts: pa.Array) -> pa.Array:
        pieces = broadcast_vocab.value.pieces
        dummy_prefix = broadcast_vocab.value.dummy_prefix
        counts = [
            Ragged(
                count_tokens_with_trie(unique_words, pieces)[word_indices.values],
                word_indices.offsets,
            ).sums()
            for unique_words, word_indices in dictionary_encode_words(
                texts, pieces, dummy_prefix
            )
        ]
        return pa.array(np.concatenate(counts))

    return count_tokens(text)


def count_document_tokens(
    docs: DataFrame, tokenizer: Tokenizer, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return ``keep_cols``, ``n_bytes`` and ``n_tokens`` for every row, including duplicates, without a shuffle."""
    return docs.select(
        *map(quoted, keep_cols),
        expr("bigint(coalesce(octet_length(text), 0)) AS n_bytes"),
        token_count(col("text"), tokenizer).alias("n_tokens"),
    )


def token_totals(
    docs: DataFrame, tokenizer: Tokenizer, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate ``n_documents``, ``n_bytes`` and ``n_tokens``, grouped on the ``by`` columns, including null keys.

    Partial aggregation runs within each task, so skew toward a single source adds no extra cost.
    """
    totals = {name: f"coalesce(sum({name}), 0)" for name in ("n_bytes", "n_tokens")}
    return aggregate(
        count_document_tokens(docs, tokenizer, by),
        map(quoted, by),
        {"n_documents": "count(*)", **totals},
    )

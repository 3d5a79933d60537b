"""Feature vocabularies stored as a single ``(feature, token, idx)`` table, built in one pass over all features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from staymatch.cluster import materialize
from staymatch.functions.sql import (
    aggregate,
    literal,
    alias_expressions,
    quoted,
    stack_records,
)
from staymatch.functions.tokens import token_list
from staymatch.operators.ordering import with_ordinal
from staymatch.schema import CATEGORICALS

# 2**14 registers give a standard error below 1%.
_SKETCH_BITS = 14


def explode_feature_values(
    rows: DataFrame,
    features: Sequence[str],
    keep_cols: Sequence[str] = (),
    split_words: bool = False,
) -> DataFrame:
    """Return one ``(feature, token)`` row per value or array element, retaining ``keep_cols``."""
    dtypes = dict(rows.dtypes)
    token_exprs = {
        name: token_list(quoted(name), dtypes[name], split_words) for name in features
    }
    return (
        rows.selectExpr(*map(quoted, keep_cols), *alias_expressions(token_exprs))
        .unpivot(list(keep_cols), None, "feature", "_tokens")
        .selectExpr("* EXCEPT (_tokens)", "explode(_tokens) AS token")
    )


def explode_tokens(
    rows: DataFrame,
    features: Sequence[str] = CATEGORICALS,
    keep_cols: Sequence[str] = (),
    split_words: bool = True,
) -> DataFrame:
    """Return one row per occurrence of a non-empty token. Strings are split on spaces if ``split_words`` is true."""
    return explode_feature_values(rows, features, keep_cols, split_words).where(
        "token <> ''"
    )


def build_vocabulary(
    rows: DataFrame, features: Sequence[str] = CATEGORICALS, split_words: bool = True
) -> DataFrame:
    """Return the distinct tokens of each feature."""
    return explode_tokens(rows, features, split_words=split_words).distinct()


def with_token_index(vocabulary: DataFrame) -> DataFrame:
    """Add ``idx``, the token's 1-based index within its feature in code point order. 0 is reserved for unknown tokens."""
    return with_ordinal(vocabulary, ["token"], per="feature").selectExpr(
        "* EXCEPT (ordinal)", "ordinal + 1 AS idx"
    )


def find_new_tokens(
    vocabulary: DataFrame, rows: DataFrame, features: Sequence[str] = CATEGORICALS
) -> DataFrame:
    """Return the tokens in ``rows`` missing from an indexed vocabulary, numbered after each feature's maximum index.

    New tokens are ordered by ``added_on``, their earliest ``event_date``, so adding several days in one batch
    assigns the same indexes as adding them one day at a time.
    """
    first_seen = aggregate(
        explode_tokens(rows, features, ["event_date"]),
        ["feature", "token"],
        {"added_on": "min(event_date)"},
    )
    new_tokens = materialize(first_seen).join(
        vocabulary, ["feature", "token"], "left_anti"
    )
    max_index_per_feature = aggregate(vocabulary, ["feature"], {"_last": "max(idx)"})
    return (
        with_ordinal(new_tokens, ["added_on", "token"], per="feature")
        .join(broadcast(max_index_per_feature), "feature", "left")
        .selectExpr(
            "feature", "token", "coalesce(_last, 0) + ordinal + 1 AS idx", "added_on"
        )
    )


def estimate_vocabulary_sizes(
    rows: DataFrame, features: Sequence[str] = CATEGORICALS
) -> DataFrame:
    """Return each feature's exact count of token ``occurrences`` and a HyperLogLog estimate of ``distinct_tokens``."""
    feature_placeholders = rows.sparkSession.range(1, numPartitions=1).selectExpr(
        stack_records(
            {"feature": literal(name), "token": "string(NULL)"} for name in features
        )
    )
    aggregations = {
        "occurrences": "count(token)",
        "distinct_tokens": f"hll_sketch_estimate(hll_sketch_agg(binary(token), {_SKETCH_BITS}))",
    }
    return aggregate(
        explode_tokens(rows, features).unionByName(feature_placeholders),
        ["feature"],
        aggregations,
    )

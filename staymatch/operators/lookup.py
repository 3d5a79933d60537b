"""Token lookups implemented as joins against a table keyed by ``(feature, token)``."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from staymatch.cluster import broadcast_limit, select_within_limit, materialize
from staymatch.functions.sql import (
    aggregate,
    literal,
    alias_expressions,
    is_in,
    quoted,
    with_columns,
)
from staymatch.operators.ordering import with_ordinal
from staymatch.schema import CATEGORICALS, UNKNOWN


def estimate_entry_bytes(num_values_expr: str) -> str:
    """Build a conservative SQL estimate of the in-memory size of a ``token`` plus the given number of 32-bit values."""
    return f"96L + octet_length(token) + 4L * {num_values_expr}"


def slot_tokens(column: str, num_slots: int | None) -> list[str]:
    """Return SQL for an array's first ``num_slots`` elements (null if absent), or for the column itself if no slots."""
    return (
        [f"get({quoted(column)}, {slot})" for slot in range(num_slots)]
        if num_slots
        else [quoted(column)]
    )


def _join_key(feature_expr: str, token_expr: str) -> str:
    """Build a composite join key. With two keys, Spark would filter and broadcast the table again for each feature."""
    return rf"concat({feature_expr}, '\t', {token_expr})"


class TokenLookup:
    """Look up values in a materialized table keyed by ``feature`` and ``token``.

    Feature sizes are estimated once. Features that fit the broadcast limit together, smallest first, share one
    broadcast that every lookup reuses; these low-cardinality features would otherwise cause the worst join
    skew. The rest use shuffle joins against the table, where adaptive execution splits skewed partitions.
    """

    def __init__(
        self, table: DataFrame, value_expr: str, small: set[str] | None = None
    ):
        """``value_expr`` is a SQL expression. ``small`` names the features to broadcast, if already known."""
        self._table, self._value = table, value_expr
        if small is None:
            num_values_expr = "2 + size(vector)" if "vector" in table.columns else "2"
            feature_sizes = aggregate(
                table,
                ["feature"],
                {"bytes": f"sum({estimate_entry_bytes(num_values_expr)})"},
            ).collect()
            small = select_within_limit(
                dict(feature_sizes), broadcast_limit(table.sparkSession)
            )
        self._small = small
        self._broadcast = broadcast(self._entries(small))

    def lookup(
        self, rows: DataFrame, feature: str, token_expr: str, output_col: str
    ) -> DataFrame:
        """Add ``output_col``: the value in ``feature`` for the SQL expression ``token_expr``, or null if unknown."""
        return self._join(
            rows, {feature}, _join_key(literal(feature), token_expr), output_col
        )

    def lookup_or_unknown(
        self, rows: DataFrame, feature: str, token_exprs: Sequence[str], output_col: str
    ) -> DataFrame:
        """Add the array ``output_col``: one value per token expression, falling back to the unknown token's value."""
        value_cols = [f"_value_{position}" for position in range(len(token_exprs))]
        for token_expr, value_col in zip(token_exprs, value_cols):
            rows = self.lookup(rows, feature, token_expr, value_col)
        rows = rows.withColumn(
            "_unknown", self.unknowns({feature}).select("_unknown").scalar()
        )
        array_expr = f"array({', '.join(f'coalesce({value_col}, _unknown)' for value_col in value_cols)}) AS {quoted(output_col)}"
        return rows.selectExpr(
            f"* EXCEPT (_unknown, {', '.join(value_cols)})", array_expr
        )

    def lookup_pairs(
        self, rows: DataFrame, features: set[str], output_col: str
    ) -> DataFrame:
        """Add ``output_col`` by joining on each row's ``feature`` and ``token``. The feature must be in ``features``."""
        join_key = _join_key("feature", "token")
        small = features & self._small
        large = features - self._small
        if not (small and large):
            return self._join(rows, features, join_key, output_col)
        broadcast_joined_df, shuffle_joined_df = (
            self._join(
                rows.where(is_in("feature", subset)), subset, join_key, output_col
            )
            for subset in (small, large)
        )
        return broadcast_joined_df.unionByName(shuffle_joined_df)

    def lookup_list(
        self,
        rows: DataFrame,
        feature: str,
        input_col: str,
        output_col: str,
        default: str,
    ) -> DataFrame:
        """Add the array ``output_col``: the value of each ``input_col`` element in order, or ``default`` if unknown.

        Each distinct array is looked up once, so ``rows`` is read twice.
        """
        exploded_df = (
            rows.select(input_col)
            .distinct()
            .selectExpr("*", f"posexplode({quoted(input_col)}) AS (_slot, _token)")
        )
        collect_expr = (
            f"collect_list(struct(_slot, coalesce(_value, {default}) AS value))"
        )
        values_df = self.lookup(exploded_df, feature, "_token", "_value")
        encoded_df = materialize(
            aggregate(
                values_df,
                [input_col],
                {output_col: f"sort_array({collect_expr}).value"},
            )
        )
        joined_df = rows.join(encoded_df, input_col, "left")
        return with_columns(
            joined_df,
            {
                output_col: f"IF(size({quoted(input_col)}) = 0, array(), {quoted(output_col)})"
            },
        )

    def unknowns(self, features: Collection[str]) -> DataFrame:
        """Return one row per feature, with its fallback value for unknown tokens as ``_unknown``."""
        unknown_df = self._table.where(
            f"{is_in('feature', features)} AND token = {literal(UNKNOWN)}"
        )
        return unknown_df.selectExpr("feature", f"{self._value} AS _unknown")

    def _entries(self, features: set[str]) -> DataFrame:
        entries_df = self._table.where(is_in("feature", features))
        return entries_df.selectExpr(
            f"{_join_key('feature', 'token')} AS _entry", f"{self._value} AS _found"
        )

    def _join(
        self, rows: DataFrame, features: set[str], join_key: str, output_col: str
    ) -> DataFrame:
        entries_df = (
            self._broadcast if features <= self._small else self._entries(features)
        )
        joined_df = rows.join(entries_df, expr(f"{join_key} = _entry"), "left")
        return joined_df.selectExpr(
            "* EXCEPT (_entry, _found)", f"_found AS {quoted(output_col)}"
        )


def as_indexes(
    rows: DataFrame, vocabulary: DataFrame, features: Sequence[str] = CATEGORICALS
) -> DataFrame:
    """Replace each categorical value or array element with its vocabulary index, or 0 if out of vocabulary."""
    token_lookup = TokenLookup(vocabulary, "idx")
    dtypes = dict(rows.dtypes)
    select_exprs = {name: quoted(name) for name in rows.columns}
    for name in sorted(features, key=lambda name: not dtypes[name].startswith("array")):
        index_col = f"_idx_{name}"
        if dtypes[name].startswith("array"):
            rows, select_exprs[name] = token_lookup.lookup_list(
                rows, name, name, index_col, "0L"
            ), quoted(index_col)
        else:
            rows, select_exprs[name] = (
                token_lookup.lookup(rows, name, quoted(name), index_col),
                f"coalesce({quoted(index_col)}, 0L)",
            )
    return rows.selectExpr(*alias_expressions(select_exprs))


def with_vectors(
    tokens: DataFrame, embeddings: DataFrame, features: Collection[str]
) -> DataFrame:
    """Add ``known`` and ``vector`` to ``(feature, token)`` rows, falling back to the feature's unknown-token vector."""
    token_lookup = TokenLookup(embeddings, "vector")
    joined_df = token_lookup.lookup_pairs(tokens, set(features), "_vector")
    return joined_df.join(
        broadcast(token_lookup.unknowns(features)), "feature", "left"
    ).selectExpr(
        *map(quoted, tokens.columns),
        "_vector IS NOT NULL AS known",
        "coalesce(_vector, _unknown) AS vector",
    )


def with_slot_vectors(
    rows: DataFrame, embeddings: DataFrame, feature: str, num_slots: int
) -> DataFrame:
    """Add ``vector``: the concatenated embeddings of the first ``num_slots`` elements of the array ``feature``."""
    joined_df = TokenLookup(embeddings, "vector").lookup_or_unknown(
        rows, feature, slot_tokens(feature, num_slots), "_slots"
    )
    return joined_df.selectExpr("* EXCEPT (_slots)", "flatten(_slots) AS vector")


def lookup_shared_embeddings(
    tokens: DataFrame, embeddings: DataFrame, table_name: str
) -> DataFrame:
    """Add each ``token``'s ``idx`` and ``vector`` from a shared table. Index 0 is the empty string and 1 is unknown."""
    entries_df = embeddings.where(f"feature = {literal(table_name)}")
    is_reserved = is_in("token", ("", UNKNOWN))
    indexed_df = with_ordinal(
        entries_df.where(f"NOT {is_reserved}"), ["token"]
    ).selectExpr("* EXCEPT (ordinal)", "ordinal + 2 AS idx")
    indexed_df = indexed_df.unionByName(
        entries_df.where(is_reserved).selectExpr("*", "IF(token = '', 0L, 1L) AS idx")
    )
    joined_df = TokenLookup(indexed_df, "struct(idx, vector)").lookup_or_unknown(
        tokens, table_name, ["token"], "_entries"
    )
    return joined_df.selectExpr(
        "* EXCEPT (_entries)", "_entries[0].idx AS idx", "_entries[0].vector AS vector"
    )

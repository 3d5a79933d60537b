"""Model weights and batch inference."""

from collections.abc import Mapping
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, when

from staymatch.cluster import broadcast_limit, select_within_limit, materialize
from staymatch.functions.sql import aggregate, literal, alias_expressions, is_in, quoted
from staymatch.functions.vectors import all_finite, assemble_vector
from staymatch.kernels.arrays import to_lists, to_matrix
from staymatch.kernels.slabs import Slabs, from_slabs, build_token_index, to_slabs
from staymatch.kernels.towers import (
    VARIANCE_EPSILON,
    TowerPass,
    numeric_matrix,
    row_by_row,
    slot_values,
    lookup_embedding_rows,
)
from staymatch.model.architecture import Architecture, Categorical, Tower
from staymatch.operators.lookup import TokenLookup, estimate_entry_bytes, slot_tokens
from staymatch.schema import MISSING, UNKNOWN

_ROWS_PER_PASS = 1024


class Embeddings:
    """Embedding tables of ``(feature, token, vector)`` rows, split into two groups by measured size.

    The smallest tables that together fit within the broadcast limit are ``resident`` and are broadcast in full.
    The ``large`` tables stay in a stored table and are accessed only through joins.
    """

    def __init__(self, table: DataFrame):
        self.spark = table.sparkSession
        self.table = table

    @cached_property
    def summary(self) -> dict:
        """Per-feature statistics: row count, size in bytes, min and max vector dimension, and validity flags."""
        summary_aggs = {
            "rows": "count(*)",
            "bytes": f"sum({estimate_entry_bytes('size(vector)')})",
            "narrowest": "min(size(vector))",
            "widest": "max(size(vector))",
            "finite": f"every({all_finite('vector')})",
            "has_unknown": f"any(token = {literal(UNKNOWN)})",
        }
        return {
            row["feature"]: row
            for row in aggregate(self.table, ["feature"], summary_aggs).collect()
        }

    @cached_property
    def large(self) -> set[str]:
        sizes = {name: stats["bytes"] for name, stats in self.summary.items()}
        return set(sizes) - select_within_limit(sizes, broadcast_limit(self.spark))

    @cached_property
    def stored(self) -> DataFrame:
        return self.table.where(is_in("feature", self.large))

    @cached_property
    def resident(self) -> Slabs:
        return to_slabs(
            self.table.where(f"NOT {is_in('feature', self.large)}")
            .toArrow()
            .sort_by("token")
        )

    def check(self, expected_dims: Mapping[str, int]) -> None:
        """Validate that each named table exists, is finite, and has the expected dimension and an unknown-token row."""
        for name, dim in expected_dims.items():
            stats = self.summary.get(name)
            if stats is None or not stats["has_unknown"]:
                raise ValueError(
                    f"Embedding table {name!r} is missing or has no {UNKNOWN} row"
                )
            if not stats["narrowest"] == stats["widest"] == dim:
                raise ValueError(
                    f"Embedding table {name!r} is not {dim} wide throughout"
                )
            if not stats["finite"]:
                raise ValueError(
                    f"Embedding table {name!r} holds a number that is not finite"
                )


class PartitionedEmbeddings(Embeddings):
    """Embeddings that are already split by size, as during training. ``stored`` holds the ``large`` features."""

    def __init__(
        self,
        spark: SparkSession,
        resident: Slabs,
        stored: DataFrame | None,
        large: set[str],
    ):
        self.spark = spark
        self.resident = resident
        self.stored = stored
        self.large = large

    @cached_property
    def table(self) -> DataFrame:
        resident_df = self.spark.createDataFrame(from_slabs(self.resident)).coalesce(1)
        return self.stored.unionByName(resident_df) if self.large else resident_df


class Model:
    """An architecture with its embeddings and dense tensors. Tensor shapes must match the architecture."""

    def __init__(
        self,
        architecture: Architecture,
        embeddings: Embeddings,
        dense: Mapping[str, np.ndarray],
    ):
        for name, shape in architecture.tensors.items():
            if name not in dense:
                raise ValueError(f"Tensor {name!r} is missing")
            if dense[name].shape != shape:
                raise ValueError(
                    f"Tensor {name!r} has shape {dense[name].shape}, not {shape}"
                )
        self.architecture = architecture
        self.embeddings = embeddings
        self.dense = dict(dense)
        self._broadcast = None

    def embed_queries(self, rows: DataFrame, output_col: str = "vector") -> DataFrame:
        """Add the query tower's output for each row, in double precision."""
        return self._embed(rows, self.architecture.query, output_col)

    def embed_items(self, rows: DataFrame, output_col: str = "vector") -> DataFrame:
        """Add the item tower's output for each row, in double precision."""
        return self._embed(rows, self.architecture.item, output_col)

    def embed_pairs(self, examples: DataFrame) -> DataFrame:
        """Add ``query_vector`` and ``item_vector``, both computed from the example's own features."""
        return self.embed_items(
            self.embed_queries(examples, "query_vector"), "item_vector"
        )

    def score_pairs(self, examples: DataFrame) -> DataFrame:
        """Add ``score``, the dot product of the query and item vectors, without returning the vectors."""
        weights = self._shared_weights()
        towers = self.architecture.towers

        def pair_score(inputs: pa.Array) -> pa.Array:
            return pa.array(
                np.einsum(
                    "ij,ij->i",
                    *(
                        _compute_vectors(tower, *weights.value, inputs)
                        for tower in towers
                    ),
                )
            )

        return self._apply(examples, towers, arrow_udf(pair_score, "double"), "score")

    def with_item_embeddings(self, items: DataFrame, join_key: str) -> DataFrame:
        """Join item id embeddings that are too large to broadcast to ``items`` on the integer id ``join_key``.

        Ids found only in the model get rows with null item columns. Examples left-joined to the result already
        have their embeddings, so they are shuffled once, while still narrow, and need no further sort or join.
        """
        architecture = self.architecture
        enriched_items = items
        tables = {
            _joined_column_name(f): f.table
            for f in architecture.item.categoricals
            if f.column == architecture.item_id
        }
        for embedding_col, table in tables.items():
            if table in self.embeddings.large:
                id_expr = "try_cast(token AS bigint)"
                embeddings_df = self.embeddings.stored.where(
                    f"feature = {literal(table)} AND string({id_expr}) = token"
                )
                vectors = embeddings_df.selectExpr(
                    *alias_expressions({join_key: id_expr, embedding_col: "vector"})
                )
                enriched_items = enriched_items.join(vectors, join_key, "full")
        return (
            items
            if enriched_items is items
            else materialize(enriched_items).hint("shuffle_hash")
        )

    def release(self) -> None:
        """Unpersist the broadcast weights from the executors. Previously returned DataFrames remain valid."""
        if self._broadcast is not None:
            self._broadcast.unpersist()

    def _shared_weights(self):
        if self._broadcast is None:
            dense = {
                name: self.dense[name].astype(np.float64)
                for name in self.architecture.tensors
            }
            tables = {
                name: (build_token_index(tokens), values)
                for name, (tokens, values) in self.embeddings.resident.items()
            }
            self._broadcast = self.embeddings.spark.sparkContext.broadcast(
                (dense, tables)
            )
        return self._broadcast

    def _embed(self, rows: DataFrame, tower: Tower, output_col: str) -> DataFrame:
        weights = self._shared_weights()

        def tower_vector(inputs: pa.Array) -> pa.Array:
            return to_lists(_compute_vectors(tower, *weights.value, inputs))

        return self._apply(
            rows, [tower], arrow_udf(tower_vector, "array<double>"), output_col
        )

    def _stored_vector(self, table: str, token: str) -> Column:
        embedding_df = self.embeddings.stored.where(
            f"feature = {literal(table)} AND token = {literal(token)}"
        )
        return embedding_df.select("vector").scalar()

    def _apply(self, rows: DataFrame, towers, udf, output_col: str) -> DataFrame:
        """Apply ``udf`` to the towers' input columns, first resolving the tokens of large tables to vectors."""
        passthrough_cols = [
            quoted(column) for column in rows.columns if column != output_col
        ]
        existing_cols = set(rows.columns)
        input_exprs = {
            column: quoted(column) for tower in towers for column in tower.columns
        }
        for feature in dict.fromkeys(
            feature for tower in towers for feature in tower.categoricals
        ):
            embedding_col = _joined_column_name(feature)
            tokens = slot_tokens(feature.column, feature.slots)
            if embedding_col in existing_cols:
                # Null ids never match in a join, but the model may have an embedding for the missing-value token.
                missing_vector = when(
                    col(quoted(feature.column)) == MISSING,
                    self._stored_vector(feature.table, MISSING),
                )
                unknown_vector = self._stored_vector(feature.table, UNKNOWN)
                rows = rows.withColumn(
                    embedding_col,
                    coalesce(quoted(embedding_col), missing_vector, unknown_vector),
                )
                input_exprs[embedding_col] = quoted(embedding_col)
            elif feature.table in self.embeddings.large:
                token_lookup = TokenLookup(
                    self.embeddings.stored, "vector", small=set()
                )
                rows = token_lookup.lookup_or_unknown(
                    rows, feature.table, tokens, embedding_col
                )
                input_exprs[embedding_col] = f"flatten({quoted(embedding_col)})"
        output = udf(expr(f"struct({', '.join(alias_expressions(input_exprs))})"))
        return rows.withColumn(output_col, output).selectExpr(
            *passthrough_cols, quoted(output_col)
        )


def _joined_column_name(feature: Categorical) -> str:
    return f"_{feature.column}_in_{feature.table}"


def _compute_vectors(
    tower: Tower, dense: Mapping, tables: Mapping, inputs: pa.Array
) -> np.ndarray:
    batch = pa.Table.from_struct_array(inputs)
    numerics = numeric_matrix(batch, tower)
    lookups = []
    for feature in tower.categoricals:
        if feature.table in tables:
            token_index, values = tables[feature.table]
            lookups.append(
                (
                    values,
                    lookup_embedding_rows(
                        slot_values(batch, feature), feature, token_index
                    ),
                )
            )
        else:
            lookups.append(
                (
                    to_matrix(batch[_joined_column_name(feature)]),
                    np.arange(batch.num_rows),
                )
            )
    vectors = np.empty((batch.num_rows, tower.widths[-1]))
    for start in range(0, batch.num_rows, _ROWS_PER_PASS):
        chunk = slice(start, start + _ROWS_PER_PASS)
        embeddings = [
            values.take(index[chunk], axis=0).reshape(len(index[chunk]), -1)
            for values, index in lookups
        ]
        vectors[chunk] = TowerPass(
            tower, dense, numerics[chunk], embeddings, row_by_row
        ).vectors
    return vectors


def with_numeric_encoding(
    rows: DataFrame, tower: Tower, dense: Mapping[str, np.ndarray]
) -> DataFrame:
    """Add a tower's ``normalized`` numeric features and the ``encoded`` output of its optional numeric layer."""

    def get_tensor(name: str) -> list:
        return dense[f"{tower.name}/{name}"].tolist()

    norm_params = zip(
        tower.numerics,
        *(
            get_tensor(f"norm/{param}")[0]
            for param in ("gamma", "beta", "mean", "variance")
        ),
    )
    normalized_exprs = (
        f"{gamma!r}D * ({quoted(name)} - {mean!r}D) / sqrt({variance!r}D + {VARIANCE_EPSILON}D) + {beta!r}D"
        for name, gamma, beta, mean, variance in norm_params
    )
    encoded_exprs = (
        "greatest(0D, "
        + " + ".join(f"normalized[{i}] * {w!r}D" for i, w in enumerate(weights))
        + f" + {bias!r}D)"
        for weights, bias in zip(
            zip(*get_tensor("numeric/kernel")), get_tensor("numeric/bias")[0]
        )
    )
    return rows.selectExpr(
        "*", f"{assemble_vector(normalized_exprs)} AS normalized"
    ).selectExpr("*", f"{assemble_vector(encoded_exprs)} AS encoded")

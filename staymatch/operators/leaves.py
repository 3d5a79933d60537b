"""Approximate retrieval with an inverted file (IVF) index: items are clustered into leaves, and a query probes a subset."""

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, expr

from staymatch.functions.sql import aggregate, quoted, summarize
from staymatch.functions.vectors import assemble_vector, squared_distance
from staymatch.kernels.arrays import split_into_chunks, to_lists, to_matrix
from staymatch.operators.clustering import (
    MAX_ITERATIONS,
    fit_centres,
    with_nearest_centre,
)
from staymatch.operators.search import ItemIndex
from staymatch.schema import EMBEDDING_DIM
from staymatch.sources.tables import store_table

NUM_LEAVES = 100
NUM_LEAVES_TO_SEARCH = 30


@dataclass(frozen=True)
class LeafSearch:
    """Approximate search settings: the total number of ``leaves`` and the number ``searched`` per query.

    For a large catalogue, a good number of leaves is a few times the square root of its size.
    """

    leaves: int = NUM_LEAVES
    searched: int = NUM_LEAVES_TO_SEARCH

    @classmethod
    def asked_for(
        cls, approximate: bool, leaves: int | None, leaves_searched: int | None
    ) -> "LeafSearch | None":
        """Build settings from job options, or return None (exact search) if none of them is set."""
        return (
            cls(leaves or NUM_LEAVES, leaves_searched or NUM_LEAVES_TO_SEARCH)
            if approximate or leaves or leaves_searched
            else None
        )


@dataclass(frozen=True)
class LeafIndex:
    """IVF index. ``members`` has each item's id, ``vector`` and ``leaf``; ``centres`` has one row per non-empty leaf."""

    members: DataFrame
    centres: DataFrame
    item_id: str
    _opened: dict[int, ItemIndex] = field(default_factory=dict, init=False, repr=False)

    @classmethod
    def build(
        cls,
        items: DataFrame,
        item_id: str,
        path: str,
        width: int = EMBEDDING_DIM,
        leaves: int = NUM_LEAVES,
        seed: int = 0,
        max_iterations: int = MAX_ITERATIONS,
    ) -> "LeafIndex":
        """Cluster the finite vectors of ``items`` with ``fit_centres`` and write the index, overwriting any existing one."""
        items = items.select(item_id, "vector")
        assigned_df = with_nearest_centre(
            items, fit_centres(items, leaves, seed, max_iterations), "leaf"
        )
        members_df = store_table(
            assigned_df.orderBy("leaf", item_id), f"{path}/members"
        )
        leaf_aggs = {
            "leaf_size": "count(*)",
            "centre": assemble_vector(f"avg(vector[{dim}])" for dim in range(width)),
        }
        return cls(
            members_df,
            store_table(aggregate(members_df, ["leaf"], leaf_aggs), f"{path}/centres"),
            item_id,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LeafIndex":
        """Load a saved index from ``path``."""
        members_df = spark.read.parquet(f"{path}/members")
        return cls(
            members_df, spark.read.parquet(f"{path}/centres"), members_df.columns[0]
        )

    def describe(self) -> DataFrame:
        """Return each item's ``leaf``, the leaf size, and the item's squared ``distance`` to the leaf centroid."""
        return self.members.join(broadcast(self.centres), "leaf").selectExpr(
            quoted(self.item_id),
            "leaf",
            "leaf_size",
            f"{squared_distance('vector', 'centre')} AS distance",
        )

    def with_leaf_order(
        self, queries: DataFrame, vector: str = "vector", max_leaves: int | None = None
    ) -> DataFrame:
        """Add ``leaves``: leaf ids by descending query-centroid dot product, limited to ``max_leaves`` if given."""
        centroid_table = self.centres.select("leaf", "centre").toArrow().sort_by("leaf")
        if not centroid_table.num_rows:
            return queries.selectExpr("*", "CAST(array() AS array<int>) AS leaves")
        leaf_ids = centroid_table["leaf"].to_numpy()
        centroids = to_matrix(centroid_table["centre"])

        def rank_leaves(vectors: pa.Array) -> pa.Array:
            chunks = split_into_chunks(to_matrix(vectors), len(centroids))
            top_leaves = (
                leaf_ids[
                    np.argsort(chunk @ -centroids.T, axis=1, kind="stable")[
                        :, :max_leaves
                    ]
                ]
                for chunk in chunks
            )
            return to_lists(np.concatenate(list(top_leaves)))

        return queries.withColumn(
            "leaves", arrow_udf(rank_leaves, "array<int>")(expr(quoted(vector)))
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 100,
        leaves_searched: int = NUM_LEAVES_TO_SEARCH,
        vector: str = "vector",
        count: int | None = None,
    ) -> DataFrame:
        """Add ``ids`` and ``scores``: the top ``k`` items in each query's highest-ranked leaves, scored exactly.

        Passing the query ``count`` avoids an extra scan of the queries.
        """
        if k not in self._opened:
            self._opened[k] = ItemIndex(self.members, self.item_id, k, group="leaf")
        routed_df = self.with_leaf_order(queries, vector, leaves_searched)
        return self._opened[k].search(routed_df, vector, "leaves", count).drop("leaves")

    def release(self) -> None:
        """Release cached search resources, keeping the saved index. Search results must be materialized first."""
        while self._opened:
            self._opened.popitem()[1].release()

    def recall_by_depth(
        self, queries: DataFrame, depths: Sequence[int], k: int = 100
    ) -> DataFrame:
        """Compute recall against exact search, and the fraction of items scanned, per number of leaves searched.

        One exact search covers every depth: an item in the exact result is retrieved if its leaf is searched.
        """
        leaf_sizes = dict(self.centres.select("leaf", "leaf_size").collect())
        sizes_expr = assemble_vector(
            f"{leaf_sizes.get(leaf, 0)}L"
            for leaf in range(max(leaf_sizes, default=0) + 1)
        )
        items_df = self.members.selectExpr(
            f"struct({quoted(self.item_id)} AS id, leaf) AS located", "vector"
        )
        exact_df = self.with_leaf_order(
            ItemIndex(items_df, "located", k).search(queries.select("vector"))
        )
        required_depths_df = exact_df.selectExpr(
            "leaves",
            "transform(ids.leaf, leaf -> array_position(leaves, leaf)) AS needs",
        )
        summaries = []
        for depth in depths:
            scanned_expr = f"aggregate(slice(leaves, 1, {depth}), 0L, (items, leaf) -> items + {sizes_expr}[leaf])"
            summaries.append(
                {
                    "leaves_searched": str(depth),
                    "exact_pairs": "coalesce(sum(size(needs)), 0)",
                    "recall": f"try_divide(sum(size(filter(needs, need -> need <= {depth}))), sum(size(needs)))",
                    "scanned_share": f"try_divide(avg({scanned_expr}), {sum(leaf_sizes.values())})",
                }
            )
        return summarize(required_depths_df, [], summaries)

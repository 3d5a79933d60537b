"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame

from staymatch.functions.sql import aggregate, stack_records
from staymatch.llm.corpus import Succession
from staymatch.llm.groups import with_group_totals


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` rows for a materialized table of ``(node, other)`` edges.

    ``component`` is the smallest reachable node, which has no row of its own. Edges are rewired, without growing in
    number, until they form a star forest. The iteration count is roughly logarithmic in the length of the longest
    chain. Only the last iteration stays materialized. High-degree nodes are salted to handle skew.
    """
    edges = edges.where("node != other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    graph = Succession(edges)
    while not _is_star_forest(graph.rows):
        graph.then(_large_star).then(_small_star)
    return graph.rows.selectExpr("node", "other AS component").distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        stack_records(
            [{"node": "node", "other": "other"}, {"node": "other", "other": "node"}]
        )
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has exactly one neighbor."""
    neighbor_bounds = aggregate(
        _symmetrize_edges(edges), ["node"], {"low": "min(other)", "high": "max(other)"}
    )
    return neighbor_bounds.where("low < node AND low != high").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the smallest node in its neighborhood, including itself."""
    edges_with_min = with_group_totals(
        _symmetrize_edges(edges), ["node"], {"low": "min(other)"}, "other"
    )
    return edges_with_min.where("other > node").selectExpr(
        "other AS node", "least(node, low) AS other"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    edges_with_min = with_group_totals(edges, ["node"], {"low": "min(other)"}, "other")
    return edges_with_min.selectExpr(
        "if(other = low, node, other) AS node", "low AS other"
    ).distinct()

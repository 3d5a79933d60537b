"""Retrieval metrics for queries whose ranked results are in ``ids``.

One search at the largest k covers every smaller k.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from staymatch.functions.sql import aggregate, to_ddl, quoted, summarize
from staymatch.kernels.arrays import to_contiguous_array, position_in_group

RECALL_KS = (10, 50, 100)
ACCURACY_KS = (1, 5, 10, 50, 100)
HIT_COUNTS = {
    "queries": "count(*)",
    **{f"hits_at_{k}": f"count_if(truth_rank <= {k})" for k in RECALL_KS},
}


def with_truth_rank(results: DataFrame, truth_col: str) -> DataFrame:
    """Add ``truth_rank``: the 1-based rank of the query's ground-truth item, or null if it was not retrieved."""
    positions_df = results.selectExpr(
        "*", f"array_position(ids, {quoted(truth_col)}) AS _place"
    )
    return positions_df.selectExpr(
        "* EXCEPT (_place)", "IF(_place > 0, _place, NULL) AS truth_rank"
    )


def count_hits(ranked_results: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``HIT_COUNTS`` per group: the number of queries, and how many have their ground truth in the top k."""
    return aggregate(ranked_results, group_cols, HIT_COUNTS)


def sum_hits(
    hits: DataFrame, group_cols: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Roll up hit counts to coarser groups, also computing any ``extra_aggs``."""
    return aggregate(
        hits, group_cols, {name: f"sum({name})" for name in HIT_COUNTS} | extra_aggs
    )


def with_accuracy(hits: DataFrame, k: int = 100) -> DataFrame:
    """Add ``accuracy_at_<k>`` to aggregated hit counts."""
    return hits.selectExpr("*", f"try_divide(hits_at_{k}, queries) AS accuracy_at_{k}")


def accuracy_by_k(
    ranked_results: DataFrame, ks: Sequence[int] = ACCURACY_KS
) -> DataFrame:
    """Return the query count, hit count and top-k accuracy for each k."""
    summaries = (
        {"k": str(k), "queries": "count(*)", "hits": f"count_if(truth_rank <= {k})"}
        for k in ks
    )
    return summarize(ranked_results, [], summaries).selectExpr(
        "*", "try_divide(hits, queries) AS accuracy"
    )


def set_recall(truth_expr: str, retrieved_expr: str) -> str:
    """Build SQL for recall: the number of distinct ids in both arrays over the ground-truth length, including duplicates."""
    return f"try_divide(size(array_intersect({retrieved_expr}, {truth_expr})), size({truth_expr}))"


def list_recall_by_k(
    results: DataFrame, truth_list_col: str, ks: Sequence[int] = RECALL_KS
) -> DataFrame:
    """Return the mean per-query recall for each k, measured against each query's array of ground-truth items."""
    recall_exprs = {
        k: set_recall(quoted(truth_list_col), f"slice(ids, 1, {k})") for k in ks
    }
    return summarize(
        results,
        [],
        (
            {"k": str(k), "queries": "count(*)", "recall": f"avg({recall_exprs[k]})"}
            for k in ks
        ),
    )


def batch_hits(
    batch: pa.Table,
    truth_col: str,
    recall_ks: Sequence[int],
    accuracy_ks: Sequence[int] = (),
) -> dict:
    """Compute per-query hit totals (``hits_at_<k>``) and pooled ``recall_at_<k>`` for one complete batch.

    Pooled recall counts a ground-truth item as retrieved if any query in the batch retrieves it, and counts it
    once however many queries share it. It depends on the batch size and is much higher than per-query recall.
    """
    retrieved_ids = to_contiguous_array(batch["ids"])
    truth_ids = batch[truth_col].drop_null().unique()
    query_idx = pc.list_parent_indices(retrieved_ids).to_numpy()
    truth_idx = pc.index_in(retrieved_ids.flatten(), truth_ids).fill_null(-1).to_numpy()
    query_idx, truth_idx, positions = (
        values[truth_idx >= 0]
        for values in (query_idx, truth_idx, position_in_group(query_idx))
    )
    is_query_hit = (
        truth_idx
        == pc.index_in(batch[truth_col], truth_ids).fill_null(-1).to_numpy()[query_idx]
    )
    recalls = {
        f"recall_at_{k}": len(np.unique(truth_idx[positions < k])) / batch.num_rows
        for k in recall_ks
    }
    return recalls | {
        f"hits_at_{k}": len(np.unique(query_idx[is_query_hit & (positions < k)]))
        for k in accuracy_ks
    }


def batch_recall_by_k(
    results: DataFrame, truth_col: str, ks: Sequence[int] = RECALL_KS
) -> DataFrame:
    """Return the unweighted mean of per-batch pooled recall for each k. Each query is shuffled as a single row."""

    def compute_pooled_recalls(batch: pa.Table) -> pa.Table:
        return pa.Table.from_pylist([batch_hits(batch, truth_col, ks)])

    batches = results.select("batch_id", truth_col, "ids").groupBy("batch_id")
    recalls_df = batches.applyInArrow(
        compute_pooled_recalls, to_ddl({f"recall_at_{k}": "double" for k in ks})
    )
    summaries = (
        {"k": str(k), "batches": "count(*)", "batch_recall": f"avg(recall_at_{k})"}
        for k in ks
    )
    return summarize(recalls_df, [], summaries)


def compute_item_exposure(
    results: DataFrame,
    items: DataFrame,
    item_id: str,
    truth_col: str,
    ks: Sequence[int] = (10, 100),
) -> DataFrame:
    """Compute each item's ``in_top_<k>`` counts, ``best_rank``, and how often it was the ground truth (``chosen``)."""
    exploded_df = results.selectExpr(
        f"posexplode(concat(array({quoted(truth_col)}), ids)) AS (rank, {quoted(item_id)})"
    )
    top_k_aggs = {f"in_top_{k}": f"count_if(rank BETWEEN 1 AND {k})" for k in ks}
    counts_df = aggregate(
        exploded_df,
        [item_id],
        {
            **top_k_aggs,
            "best_rank": "min(IF(rank > 0, rank, NULL))",
            "chosen": "count_if(rank = 0)",
        },
    )
    zero_fill_exprs = [f"coalesce({name}, 0) AS {name}" for name in top_k_aggs]
    return (
        items.select(item_id)
        .join(counts_df, item_id, "left")
        .selectExpr(
            quoted(item_id),
            *zero_fill_exprs,
            "best_rank",
            "coalesce(chosen, 0) AS chosen",
        )
    )

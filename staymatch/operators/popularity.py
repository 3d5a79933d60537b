"""Popularity metrics: the accuracy of a most-clicked baseline, and model hits by item popularity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from staymatch.cluster import materialize_all
from staymatch.functions.sql import aggregate, literal, summarize
from staymatch.operators.metrics import RECALL_KS, count_hits, sum_hits
from staymatch.operators.ordering import top_k_per_group, top_k_rows
from staymatch.schema import PROPERTY_ID


def baseline_accuracy(
    train: DataFrame, queries: DataFrame, ks: Sequence[int] = RECALL_KS
) -> DataFrame:
    """Compute the accuracy of the k most clicked properties for each k and ``scope`` (overall or per destination).

    Both inputs are pre-aggregated by destination and property, so popular destinations do not cause skew.
    """
    keys = ["destination_id", PROPERTY_ID]
    order_by = ["-clicks", PROPERTY_ID]
    click_counts_df, query_counts_df = materialize_all(
        aggregate(train, keys, {"clicks": "count(*)"}),
        aggregate(queries, keys, {"asked": "count(*)"}),
    )
    top_overall_df = top_k_rows(
        aggregate(click_counts_df, [PROPERTY_ID], {"clicks": "sum(clicks)"}),
        order_by,
        max(ks),
        "overall",
    )
    top_by_destination_df = top_k_per_group(
        click_counts_df, ["destination_id"], order_by, max(ks), "destination"
    )
    ranked_df = query_counts_df.join(
        broadcast(top_overall_df.drop("clicks")), PROPERTY_ID, "left"
    ).join(top_by_destination_df, keys, "left")
    summaries = (
        {
            "scope": literal(scope),
            "k": str(k),
            "queries": "coalesce(sum(asked), 0)",
            "hits": f"coalesce(sum(IF({scope} <= {k}, asked, 0)), 0)",
        }
        for scope in ("overall", "destination")
        for k in ks
    )
    return summarize(ranked_df, [], summaries).selectExpr(
        "*", "try_divide(hits, queries) AS accuracy"
    )


def hits_by_popularity_band(
    ranked_results: DataFrame, train_counts: DataFrame
) -> DataFrame:
    """Count hits by ``band_floor``: the ground-truth property's ``train_rows`` rounded down to a power of ten, or 0."""
    band_expr = (
        "coalesce(bigint(rpad('1', length(string(train_rows)), '0')), 0) AS band_floor"
    )
    banded_df = (
        count_hits(ranked_results, [PROPERTY_ID])
        .join(train_counts, PROPERTY_ID, "left")
        .selectExpr("*", band_expr)
    )
    hits_df = sum_hits(banded_df, ["band_floor"], properties="count(*)")
    return hits_df.selectExpr(
        "band_floor", "properties", "* EXCEPT (band_floor, properties)"
    )

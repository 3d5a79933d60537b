"""Brute-force DuckDB reference queries for the metrics and losses."""

from staymatch.operators.history import LOGGED_AS
from staymatch.plans.embedding_sql import with_property_vector, with_query_vector
from staymatch.plans.preparation_sql import (
    IS_COMPLETE,
    SAMPLING_PROBABILITY,
    TRAIN_EXAMPLES,
    VALIDATION_EXAMPLES,
    expand_template,
)
from staymatch.plans.retrieval_sql import (
    EXACT_TOP_K,
    GENERATE_CANDIDATES,
    PROPERTIES,
    QUERIES,
)

_HIT_AGGREGATES = f"count(*) AS queries, {expand_template('count(*) FILTER (rank <= @) AS hits_at_@', (10, 50, 100))}"
_GROUND_TRUTH_RANKS = f"""
SELECT * FROM {QUERIES} LEFT JOIN ({EXACT_TOP_K}) USING (query_id, prop_id) WHERE prop_id IS NOT NULL
"""

TOP_K_ACCURACY = f"""
SELECT k, count(query_id) AS queries, count(*) FILTER (rank <= k) AS hits, hits / nullif(queries, 0) AS accuracy
FROM (SELECT unnest([1, 5, 10, 50, 100]) AS k) LEFT JOIN ({_GROUND_TRUTH_RANKS}) ON true GROUP BY k
"""

ACCURACY_BY_DESTINATION = f"""
SELECT destination_id, {_HIT_AGGREGATES}, count(*) FILTER (prop_id NOT IN (SELECT prop_id FROM {PROPERTIES})) AS unretrievable,
       hits_at_100 / queries AS accuracy_at_100
FROM ({_GROUND_TRUTH_RANKS}) GROUP BY destination_id
"""

DAILY_ACCURACY = f"""
SELECT search_timestamp::date AS event_date, {_HIT_AGGREGATES}, hits_at_100 / queries AS accuracy_at_100
FROM ({_GROUND_TRUTH_RANKS}) WHERE search_timestamp IS NOT NULL GROUP BY 1
"""

# Requires the CTEs examples (batch_id, query_id, prop_id) and lists (query_id, rank, prop_id).
_POOLED_RECALL = """
SELECT k, count(*) AS batches, avg(recall) AS batch_recall FROM (
    SELECT k, count(DISTINCT prop_id) FILTER (best <= k) / count(*) AS recall
    FROM examples
    LEFT JOIN (SELECT batch_id, lists.prop_id, min(rank) AS best FROM lists JOIN examples USING (query_id) GROUP BY ALL)
        USING (batch_id, prop_id), (SELECT unnest([10, 50, 100]) AS k)
    GROUP BY k, batch_id)
GROUP BY k
"""
_BATCH_ID = "(row_number() OVER (ORDER BY query_id) - 1) // 2048 AS batch_id"

BATCH_RECALL_AT_K = f"""
WITH examples AS (SELECT *, {_BATCH_ID} FROM {QUERIES} WHERE prop_id IS NOT NULL), lists AS ({EXACT_TOP_K})
{_POOLED_RECALL}
"""

CLICK_LIST_RECALL = f"""
SELECT k, count(*) AS queries, avg(coalesce(len(list_intersect(truths, ids[:k])), 0) / len(truths)) AS recall
FROM (SELECT query_id, list_filter(clicked_prop_ids, lambda id: id IS NOT NULL) AS truths FROM {QUERIES})
LEFT JOIN (SELECT query_id, list(prop_id ORDER BY rank) AS ids FROM ({EXACT_TOP_K}) GROUP BY query_id) USING (query_id),
     (SELECT unnest([10, 50, 100]) AS k)
WHERE len(truths) > 0 GROUP BY k
"""

CATALOG_EXPOSURE = f"""
SELECT prop_id, count(*) FILTER (rank <= 10) AS in_top_10, count(rank) AS in_top_100, min(rank) AS best_rank,
       (SELECT count(*) FROM {QUERIES} q WHERE q.prop_id = p.prop_id) AS chosen
FROM {PROPERTIES} p LEFT JOIN ({EXACT_TOP_K}) USING (prop_id) GROUP BY prop_id
"""

_BATCHED_PAIRS = f"""
SELECT query_id, prop_id, q.vector AS query_vector, p.vector AS property_vector, {_BATCH_ID},
       greatest(count(*) OVER (PARTITION BY prop_id) / count(*) OVER (), 1e-6) AS probability
FROM {QUERIES} q JOIN {PROPERTIES} p USING (prop_id)
"""

# Requires an examples CTE with the same columns as _BATCHED_PAIRS.
_SCORES = """
SELECT batch_id, own.query_id, own.query_id = other.query_id AS positive, own.prop_id <> other.prop_id AS negative,
       list_inner_product(own.query_vector, other.property_vector) AS score, other.probability,
       list_inner_product(own.query_vector, own.property_vector) AS positive_score
FROM examples own JOIN examples other USING (batch_id)
"""


def _batch_loss_sql(logit_expr: str, pair_filter: str) -> str:
    return f"""
    SELECT batch_id, count(*) AS examples, sum(loss) AS loss FROM (
        SELECT batch_id, ln(sum(exp(logit - highest))) + highest - max(logit) FILTER (positive) AS loss
        FROM (SELECT batch_id, query_id, positive, {logit_expr} AS logit,
                     max({logit_expr}) OVER (PARTITION BY query_id) AS highest
              FROM ({_SCORES}) WHERE {pair_filter})
        GROUP BY batch_id, query_id, highest)
    GROUP BY batch_id
    """


IN_BATCH_SCORES = f"""
WITH examples AS ({_BATCHED_PAIRS})
SELECT query_id, batch_id, positive_score, count(*) FILTER (NOT positive AND NOT negative) AS accidental_hits,
       count(*) FILTER (negative) AS negatives, max(score) FILTER (negative) AS best_negative_score,
       1 + count(*) FILTER (negative AND score > positive_score) AS batch_rank
FROM ({_SCORES}) GROUP BY query_id, batch_id, positive_score
"""

VALIDATION_LOSS = f"""
WITH examples AS ({_BATCHED_PAIRS})
SELECT *, loss / examples AS mean_loss, 0::double AS regularization_loss, loss AS total_loss
FROM ({_batch_loss_sql("score", "positive OR negative")})
"""

CORRECTED_TRAINING_LOSS = f"""
WITH examples AS ({_BATCHED_PAIRS})
SELECT corrected.*, plain.loss AS plain_loss
FROM ({_batch_loss_sql("score - ln(probability)", "positive OR negative")}) corrected
JOIN ({_batch_loss_sql("score", "true")}) plain USING (batch_id)
"""

EVALUATE_SAVED_MODEL = f"""
WITH examples AS MATERIALIZED (
    SELECT search_id AS query_id, impression_prop_id AS prop_id, query_vector, property_vector, {_BATCH_ID},
           1 AS probability
    FROM ({with_property_vector(with_query_vector(VALIDATION_EXAMPLES))})),
lists AS MATERIALIZED (SELECT search_id AS query_id, rank, impression_prop_id AS prop_id FROM ({GENERATE_CANDIDATES})),
recalls AS (SELECT {expand_template("max(batch_recall) FILTER (k = @) AS recall_at_@", (10, 50, 100))} FROM ({_POOLED_RECALL})),
accuracies AS (
    SELECT {expand_template("avg(coalesce(rank <= @, false)::int) AS top_@_accuracy", (1, 5, 10, 50, 100))}
    FROM examples LEFT JOIN lists USING (query_id, prop_id)),
losses AS (SELECT sum(loss) / sum(examples) AS loss FROM ({_batch_loss_sql("score", "positive OR negative")}))
SELECT (SELECT count(*) FROM examples) AS queries, *, 0::double AS regularization_loss, loss AS total_loss
FROM recalls, accuracies, losses
"""

ACCURACY_BY_POPULARITY = f"""
SELECT coalesce(pow(10, floor(log10(train_rows)))::bigint, 0) AS band_floor,
       count(DISTINCT impression_prop_id) AS properties, {_HIT_AGGREGATES}, hits_at_100 / queries AS accuracy_at_100
FROM (SELECT * FROM ({VALIDATION_EXAMPLES}) WHERE {IS_COMPLETE})
LEFT JOIN ({GENERATE_CANDIDATES}) USING (search_id, impression_prop_id)
LEFT JOIN ({SAMPLING_PROBABILITY}) USING (impression_prop_id)
GROUP BY 1
"""

_SCOPES = "unnest(['overall', 'destination']) AS scope, unnest(['', destination_id]) AS area, impression_prop_id"

POPULARITY_BASELINE = f"""
WITH popular AS (
    SELECT *, row_number() OVER (PARTITION BY scope, area ORDER BY count(*) DESC, impression_prop_id) AS rank
    FROM (SELECT {_SCOPES} FROM ({TRAIN_EXAMPLES})) GROUP BY scope, area, impression_prop_id)
SELECT scope, k, count(*) AS queries, count(*) FILTER (rank <= k) AS hits, hits / queries AS accuracy
FROM (SELECT {_SCOPES} FROM ({VALIDATION_EXAMPLES}) WHERE {IS_COMPLETE})
LEFT JOIN popular USING (scope, area, impression_prop_id), (SELECT unnest([10, 50, 100]) AS k)
GROUP BY scope, k
"""

METRIC_HISTORY = f"""
SELECT run_id, epoch,
       {", ".join(f"max(metric_value) FILTER (metric = '{name}') AS {column}" for column, name in LOGGED_AS.items())}
FROM (SELECT * FROM metric_log
      QUALIFY row_number() OVER (PARTITION BY run_id, epoch, metric ORDER BY logged_at DESC, metric_value DESC) = 1)
GROUP BY run_id, epoch
"""

BEST_EPOCHS = f"""
SELECT run_id, recipe, epochs, epoch AS best_epoch, recall_at_100, loss,
       rank() OVER (PARTITION BY recipe ORDER BY recall_at_100 DESC) AS place
FROM (SELECT * FROM ({METRIC_HISTORY}) WHERE isfinite(recall_at_100) AND isfinite(loss)
      QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY recall_at_100 DESC, epoch) = 1)
JOIN (SELECT run_id, min(recipe) AS recipe, count(DISTINCT epoch) AS epochs FROM metric_log GROUP BY 1) USING (run_id)
"""

"""DuckDB reference queries for exact, brute-force retrieval."""

from staymatch.plans.embedding_sql import (
    PROPERTY_TOWER_EMBED,
    QUERY_TOWER_EMBED,
    valid_vectors_sql,
    with_query_vector,
)
from staymatch.plans.preparation_sql import IMPRESSION_RECORDS, VALIDATION_EXAMPLES

QUERIES = f"(SELECT * REPLACE (vector::double[] AS vector) FROM ({valid_vectors_sql('query_vectors')}))"
PROPERTIES = f"(SELECT * REPLACE (vector::double[] AS vector) FROM ({valid_vectors_sql('property_vectors')}))"


def _best(scored_pairs_sql: str, query_key: str, item_key: str, k: int) -> str:
    return f"""
    SELECT {query_key}, row_number() OVER (PARTITION BY {query_key} ORDER BY score DESC, {item_key})::int AS rank, {item_key}, score
    FROM ({scored_pairs_sql}) QUALIFY rank <= {k}
    """


_SCORE = "list_inner_product(q.vector, p.vector) AS score"

EXACT_TOP_K = _best(
    f"SELECT query_id, p.prop_id, {_SCORE} FROM {QUERIES} q, {PROPERTIES} p",
    "query_id",
    "prop_id",
    100,
)

SIMILAR_PROPERTIES = _best(
    f"""SELECT q.prop_id, p.prop_id AS similar_prop_id, {_SCORE}
        FROM {PROPERTIES} q, {PROPERTIES} p WHERE p.prop_id <> q.prop_id""",
    "prop_id",
    "similar_prop_id",
    10,
)

DESTINATION_TOP_K = _best(
    f"""SELECT query_id, p.prop_id, {_SCORE}
        FROM {QUERIES} q
        JOIN (SELECT DISTINCT destination_id, impression_prop_id FROM ({IMPRESSION_RECORDS})) USING (destination_id)
        JOIN {PROPERTIES} p ON p.prop_id = impression_prop_id""",
    "query_id",
    "prop_id",
    100,
)

GENERATE_CANDIDATES = _best(
    f"""SELECT search_id, impression_prop_id, {_SCORE}
        FROM (SELECT search_id, query_vector AS vector FROM ({with_query_vector(VALIDATION_EXAMPLES)})) q,
             ({PROPERTY_TOWER_EMBED}) p""",
    "search_id",
    "impression_prop_id",
    100,
)

_LOG_ROW_PAIRS = f"""
SELECT log_row, search_id, search_timestamp, impression_prop_id, {_SCORE}
FROM (SELECT *, row_number() OVER () AS log_row FROM ({QUERY_TOWER_EMBED})) q, ({PROPERTY_TOWER_EMBED}) p
"""

_LOG_ROW_TOP_K = _best(
    _LOG_ROW_PAIRS, "log_row, search_id, search_timestamp", "impression_prop_id", 10
)

TOP_TEN_PER_LOG_ROW = f"SELECT * EXCLUDE (log_row) FROM ({_LOG_ROW_TOP_K})"

"""DuckDB reference queries for the saved model's embedding lookups and towers."""

from staymatch.plans.preparation_sql import (
    ALL_EXAMPLES,
    CANDIDATE_CATALOG,
    CONVERTED_IMPRESSIONS,
    DATE_FEATURES,
    IS_COMPLETE,
    VALIDATION_EXAMPLES,
    expand_template,
)
from staymatch.schema import (
    AMENITIES,
    CALENDAR_FEATURES,
    MONTH_FEATURES,
    PROPERTY_CATEGORICALS,
    SEARCH_NUMERICS,
)

_QUERY_CATEGORICALS = (
    "point_of_sale",
    "geo_location_country",
    "destination_id",
    *CALENDAR_FEATURES,
)
_SCALAR_CATEGORICALS = (*_QUERY_CATEGORICALS, *PROPERTY_CATEGORICALS)
_SAVED_EMBEDDINGS = (
    "(SELECT * FROM id_embeddings UNION ALL SELECT * FROM code_embeddings)"
)


def _embedding_lookup_sql(feature: str, token_expr: str) -> str:
    lookup_template = f"(SELECT saved.vector FROM {_SAVED_EMBEDDINGS} saved WHERE saved.feature = '{feature}' AND saved.token = @)"
    return f"coalesce({expand_template(lookup_template, [token_expr, repr('[UNK]')])})"


def _tensor(name: str) -> str:
    return f"(SELECT weights::double[] FROM dense_weights WHERE tensor = '{name}')"


def _normalized(tower: str, numeric_cols: tuple[str, ...]) -> str:
    norm_params = ", ".join(
        _tensor(f"{tower}/norm/{param}")
        for param in ("gamma", "beta", "mean", "variance")
    )
    zipped = f"list_zip([{expand_template('@::double', numeric_cols)}], {norm_params})"
    return f"list_transform({zipped}, lambda n: n[2] * (n[1] - n[4]) / sqrt(n[5] + 0.001) + n[3])"


def _layer(rows: str, layer_name: str, relu: bool) -> str:
    """Build a query that applies a dense layer to the list column ``x`` of ``rows``."""
    linear_expr = "list_inner_product(x, unit) + bias[j]"
    return f"""
    SELECT input.* REPLACE (list_transform(units, lambda unit, j: {f"greatest(0, {linear_expr})" if relu else linear_expr}) AS x)
    FROM ({rows}) input, (
        SELECT list_transform(range(n_cols), lambda j: weights[j + 1 : n_rows * n_cols : n_cols]::double[]) AS units,
               {_tensor(f"{layer_name}/bias")} AS bias
        FROM dense_weights WHERE tensor = '{layer_name}/kernel')
    """


def _tower(rows: str, tower: str, feature_exprs: list[str], output_col: str) -> str:
    inputs = f"SELECT *, flatten([{expand_template('@::double[]', feature_exprs)}]) AS x FROM ({rows})"
    outputs = _layer(
        _layer(inputs, f"{tower}/dense_1", relu=True), f"{tower}/dense_2", relu=False
    )
    return f"""
    SELECT * EXCLUDE (x, squares), list_transform(x, lambda y: y / sqrt(greatest(squares, 1e-12)) + 1e-7) AS {output_col}
    FROM (SELECT *, list_inner_product(x, x) AS squares FROM ({outputs}))
    """


_FILTER_SLOT_EMBEDDINGS = [
    _embedding_lookup_sql("applied_filters", f"applied_filters[{slot}]")
    for slot in (1, 2, 3, 4)
]


def with_query_vector(rows: str) -> str:
    """Build a query that filters ``rows`` to complete records and adds ``query_vector``."""
    feature_exprs = [
        _normalized("query", SEARCH_NUMERICS),
        *(_embedding_lookup_sql(name, name) for name in _QUERY_CATEGORICALS),
        *_FILTER_SLOT_EMBEDDINGS,
    ]
    return _tower(
        f"SELECT * FROM ({rows}) WHERE {IS_COMPLETE}",
        "query",
        feature_exprs,
        "query_vector",
    )


def with_property_vector(rows: str) -> str:
    """Build a query that adds ``property_vector`` to ``rows``."""
    feature_exprs = [
        _normalized("property", AMENITIES),
        *(_embedding_lookup_sql(name, name) for name in PROPERTY_CATEGORICALS),
    ]
    return _tower(rows, "property", feature_exprs, "property_vector")


SEARCH_INPUTS = f"""
SELECT * REPLACE ({expand_template("coalesce(@::varchar, 'MISSING') AS @", _QUERY_CATEGORICALS)},
                  string_split(coalesce(nullif(applied_filters, ''), 'MISSING'), '|') AS applied_filters)
FROM (SELECT * EXCLUDE (impressions), {DATE_FEATURES} FROM search_log)
"""

MODEL_STORE = f"""
SELECT 'embedding' AS kind, feature AS name, token, 1 AS n_rows, len(vector)::int AS n_cols, vector AS weights
FROM {_SAVED_EMBEDDINGS} UNION ALL SELECT 'dense', tensor, '', n_rows, n_cols, weights FROM dense_weights
"""

EMBEDDING_LOOKUP = f"""
WITH examples AS MATERIALIZED ({VALIDATION_EXAMPLES}),
asked AS (
    {expand_template("SELECT search_id, '@' AS feature, @ AS token FROM examples", _SCALAR_CATEGORICALS, " UNION ALL ")})
SELECT asked.*, own.vector IS NOT NULL AS known, coalesce(own.vector, other.vector) AS vector
FROM asked LEFT JOIN {_SAVED_EMBEDDINGS} own USING (feature, token)
JOIN {_SAVED_EMBEDDINGS} other ON other.feature = asked.feature AND other.token = '[UNK]'
"""

MULTIVALENT_LOOKUP = f"""
SELECT search_id, search_timestamp, flatten([{", ".join(_FILTER_SLOT_EMBEDDINGS)}]) AS vector FROM ({SEARCH_INPUTS})
"""

SHARED_EMBEDDING_LOOKUP = f"""
WITH searches AS ({SEARCH_INPUTS}),
asked AS ({expand_template("SELECT search_id, '@' AS feature, @ AS token FROM searches", MONTH_FEATURES, " UNION ALL ")}),
shared AS (
    SELECT token, vector, row_number() OVER (ORDER BY token <> '', token <> '[UNK]', token) - 1 AS idx
    FROM code_embeddings WHERE feature = 'shared_month')
SELECT asked.*, coalesce(own.idx, other.idx) AS idx, coalesce(own.vector, other.vector) AS vector
FROM asked LEFT JOIN shared own USING (token) JOIN shared other ON other.token = '[UNK]'
"""


def valid_vectors_sql(table: str, width: int = 64) -> str:
    """Build a query for the rows of ``table`` whose vector has exactly ``width`` elements, all finite."""
    finite_count = "len(list_filter(vector, lambda x: isfinite(x)))"
    return f"SELECT * FROM {table} WHERE len(vector) = {width} AND {finite_count} = {width}"


PRETRAINED_EMBEDDINGS = f"""
SELECT feature, token, prop_id IS NOT NULL AS replaced, coalesce(supplied.vector, saved.vector) AS vector
FROM id_embeddings saved LEFT JOIN ({valid_vectors_sql("pretrained_vectors", 32)}) supplied
    ON feature = 'impression_prop_id' AND token = prop_id::varchar
"""

_NORMALIZED_SEARCHES = f"""
SELECT *, normalized AS x FROM (
    SELECT search_id, search_timestamp, {_normalized("query", SEARCH_NUMERICS)} AS normalized
    FROM ({SEARCH_INPUTS}) WHERE {IS_COMPLETE})
"""

NUMERIC_ENCODE = f"SELECT * EXCLUDE (x), x AS encoded FROM ({_layer(_NORMALIZED_SEARCHES, 'query/numeric', relu=True)})"

L2_NORMALIZE = """
SELECT query_id, CASE WHEN len(list_filter(vector, lambda x: isfinite(x))) = len(vector)
                      THEN list_transform(vector, lambda x: x / sqrt(greatest(squares, 1e-12)) + 1e-7) END AS vector
FROM (SELECT *, list_sum(list_transform(vector, lambda x: x::double * x)) AS squares FROM query_vectors)
"""

QUERY_TOWER_EMBED = f"""
SELECT search_id, search_timestamp, query_vector AS vector FROM ({with_query_vector(SEARCH_INPUTS)})
"""

PROPERTY_TOWER_EMBED = f"""
SELECT impression_prop_id, property_vector AS vector FROM ({with_property_vector(CANDIDATE_CATALOG)})
"""

PAIR_EMBED = f"""
SELECT dataset, search_id, impression_rank, impression_prop_id, query_vector, property_vector,
       list_inner_product(query_vector, property_vector) AS score
FROM ({with_property_vector(with_query_vector(ALL_EXAMPLES))})
"""

RERANK_IMPRESSIONS = f"""
WITH scored AS MATERIALIZED (
    SELECT search_id, search_timestamp, impression_rank, numeric_id AS impression_prop_id, clicked,
           list_inner_product(query_vector, property_vector) AS score
    FROM ({with_property_vector(with_query_vector(CONVERTED_IMPRESSIONS))}))
SELECT *, (SELECT 1 + count(*) FROM scored other
           WHERE other.search_id = own.search_id AND other.search_timestamp = own.search_timestamp
             AND other.score > own.score + 1e-12)::int AS model_rank
FROM scored own
"""

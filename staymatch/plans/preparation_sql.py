"""Unoptimized DuckDB reference queries for the prepared datasets: join first, then filter, window and aggregate."""

from staymatch.schema import (
    AMENITIES,
    PROPERTY_ATTRIBUTES,
    DATE_COLUMNS,
    EXAMPLE_SCHEMA,
    NUMERICS,
    PROPERTY_CATEGORICALS,
    IMPRESSION_RECORD_SCHEMA,
    SEARCH_LOG_SCHEMA,
    SEARCH_NUMERICS,
    SEARCH_CATEGORICALS,
)

STRING_FEATURES = (*PROPERTY_CATEGORICALS, *SEARCH_CATEGORICALS)
IS_COMPLETE = " AND ".join(f"{name} IS NOT NULL" for name in SEARCH_NUMERICS)
CLICK_ORDER = "impression_is_trans DESC, impression_num_clicks DESC, impression_rank, impression_prop_id"


def expand_template(template: str, names, separator: str = ", ") -> str:
    """Substitute each name for ``@`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.replace("@", str(name)) for name in names)


def _parse_field_sql(position: int, dtype: str) -> str:
    number_pattern = (
        "([+-]?[0-9]+(?:[.][0-9]*)?)"
        if dtype == "float"
        else "([+-]?[0-9]+)(?:[.][0-9]*)?"
    )
    return f"TRY_CAST(regexp_extract(fields[{position}], '^ *{number_pattern} *$', 1) AS {dtype})"


def _parse_cell_sql(position: int, dtype: str) -> str:
    cell = f"cells[{position}]"
    date_pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
    if dtype == "string":
        return f"nullif({cell}, '')"
    timestamp_pattern = (
        date_pattern + " ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]{1,6})?"
    )
    pattern = {"date": date_pattern, "timestamp_ntz": timestamp_pattern}.get(
        dtype, "[+-]?[0-9]+"
    )
    return f"CASE WHEN regexp_full_match({cell}, '{pattern}') THEN TRY_CAST({cell} AS {dtype.removesuffix('_ntz')}) END"


DATE_FEATURES = f"""{expand_template("month(@)::int AS @_month, (dayofweek(@) + 1)::int AS @_dayofweek", DATE_COLUMNS)},
    (checkout_date - search_timestamp::date)::int AS days_till_trip,
    (checkout_date - checkin_date)::int AS length_of_stay"""

IMPRESSION_RECORDS = f"""
SELECT *, {", ".join(f"{_parse_field_sql(i, dtype)} AS {name}" for i, (name, dtype) in enumerate(IMPRESSION_RECORD_SCHEMA.items(), 1))}
FROM (SELECT * EXCLUDE (impressions), string_split(unnest(string_split(impressions, '|')), ',') AS fields
      FROM search_log WHERE checkin_date IS NOT NULL AND impressions <> '')
"""

IMPRESSION_FEATURES = f"""
SELECT {expand_template("@", list(SEARCH_LOG_SCHEMA)[:-2])}, string_split(nullif(applied_filters, ''), '|') AS applied_filters,
       search_timestamp::date AS event_date, {expand_template("@", IMPRESSION_RECORD_SCHEMA)}, {expand_template("coalesce(@, 0) AS @", AMENITIES)},
       CASE WHEN impression_num_clicks > 0 THEN 1 ELSE 0 END AS clicked, {DATE_FEATURES}
FROM ({IMPRESSION_RECORDS}) LEFT JOIN amenities ON impression_prop_id = prop_id
"""

CANDIDATE_CATALOG = f"""
SELECT coalesce(impression_prop_id::varchar, 'MISSING') AS impression_prop_id,
       {expand_template("coalesce(ceil(avg(@))::bigint::varchar, 'MISSING') AS @", PROPERTY_ATTRIBUTES)},
       {expand_template("ceil(avg(@))::float AS @", AMENITIES)}
FROM (SELECT DISTINCT {expand_template("@", PROPERTY_CATEGORICALS + AMENITIES)} FROM ({IMPRESSION_FEATURES})) GROUP BY 1
"""

CONVERTED_IMPRESSIONS = f"""
SELECT impression_prop_id AS numeric_id, * REPLACE (
    {expand_template("coalesce(@::varchar, 'MISSING') AS @", STRING_FEATURES)},
    coalesce(applied_filters, ['MISSING']) AS applied_filters, {expand_template("@::float AS @", NUMERICS)})
FROM ({IMPRESSION_FEATURES})
"""

TRAIN_EXAMPLES = f"""
SELECT {expand_template("@", EXAMPLE_SCHEMA)} FROM ({CONVERTED_IMPRESSIONS}) WHERE clicked = 1 AND event_date < DATE '2021-07-24'
"""

VALIDATION_CLICKS = f"SELECT * FROM ({CONVERTED_IMPRESSIONS}) WHERE clicked = 1 AND event_date >= DATE '2021-07-24'"

VALIDATION_EXAMPLES = f"""
WITH taken AS ({VALIDATION_CLICKS}),
lists AS (
    SELECT search_id, list(numeric_id ORDER BY {CLICK_ORDER.replace("impression_prop_id", "numeric_id")}) AS ids
    FROM taken WHERE numeric_id IS NOT NULL GROUP BY search_id),
chosen AS (
    SELECT {expand_template("@", EXAMPLE_SCHEMA)} FROM taken
    QUALIFY 1 = row_number() OVER (
        PARTITION BY search_id
        ORDER BY search_timestamp DESC, {CLICK_ORDER.replace("impression_prop_id", "numeric_id")},
                 {expand_template("@", EXAMPLE_SCHEMA)}))
SELECT chosen.*, coalesce(ids, []) AS clicked_impression_prop_ids FROM chosen LEFT JOIN lists USING (search_id)
"""

ALL_EXAMPLES = f"""
SELECT 'train' AS dataset, * FROM ({TRAIN_EXAMPLES})
UNION ALL SELECT 'val', * EXCLUDE (clicked_impression_prop_ids) FROM ({VALIDATION_EXAMPLES})
"""

RUNNING_CLICK_LISTS = f"""
WITH taken AS (SELECT * FROM ({IMPRESSION_FEATURES}) WHERE clicked = 1 AND event_date >= DATE '2021-07-24'),
lists AS (SELECT search_id, list(impression_prop_id ORDER BY {CLICK_ORDER}) AS ids FROM taken GROUP BY search_id),
reach AS (
    SELECT *, count(*) OVER (PARTITION BY search_id ORDER BY impression_is_trans DESC, impression_num_clicks DESC) AS n
    FROM taken)
SELECT search_id, impression_rank, impression_prop_id, impression_is_trans, impression_num_clicks,
       list_filter(ids[:n], lambda id: id IS NOT NULL) AS clicked_impression_prop_ids
FROM reach JOIN lists USING (search_id)
"""


def unpivot_categoricals_sql(
    table: str, id_columns: str = "", split_words: bool = True
) -> str:
    """Build SQL that unpivots the categoricals of ``table`` into rows of ``id_columns`` plus ``(feature, token)``."""
    token_expr = "unnest(string_split(@, ' '))" if split_words else "@"
    string_features_sql = expand_template(
        f"SELECT {id_columns} '@' AS feature, {token_expr} AS token FROM {table}",
        STRING_FEATURES,
        " UNION ALL ",
    )
    return f"{string_features_sql} UNION ALL SELECT {id_columns} 'applied_filters', unnest(applied_filters) FROM {table}"


TRAIN_TOKENS = f"WITH train AS MATERIALIZED ({TRAIN_EXAMPLES}) SELECT * FROM ({unpivot_categoricals_sql('train')}) WHERE token <> ''"

VOCABULARY_INDEX = f"""
SELECT *, row_number() OVER (PARTITION BY feature ORDER BY token) AS idx FROM (SELECT DISTINCT * FROM ({TRAIN_TOKENS}))
"""

SAMPLING_PROBABILITY = f"""
SELECT impression_prop_id, count(*) AS train_rows, count(*) / sum(count(*)) OVER () AS sampling_prob
FROM ({TRAIN_EXAMPLES}) GROUP BY impression_prop_id
"""

ATTACH_SAMPLING_PROB = f"""
SELECT dataset, search_id, impression_rank, impression_prop_id,
       coalesce(sampling_prob, 0)::float AS candidate_sampling_probability
FROM ({ALL_EXAMPLES}) LEFT JOIN ({SAMPLING_PROBABILITY}) USING (impression_prop_id)
"""

INDEX_LOOKUP = f"""
WITH vocabulary AS MATERIALIZED ({VOCABULARY_INDEX}),
filters AS (SELECT list(token ORDER BY idx) AS known FROM vocabulary WHERE feature = 'applied_filters')
SELECT dataset, search_id, impression_rank,
       {expand_template("coalesce((SELECT idx FROM vocabulary WHERE feature = '@' AND token = e.@), 0) AS @", STRING_FEATURES)},
       list_transform(applied_filters, lambda name: coalesce(list_position(known, name), 0)::bigint) AS applied_filters
FROM ({ALL_EXAMPLES}) e, filters
"""

SEQUENTIAL_BATCHES = f"""
SELECT *, ordinal // 2048 AS batch_id FROM (
    SELECT 'val' AS dataset, search_id::varchar AS row_key, row_number() OVER (ORDER BY search_id) - 1 AS ordinal
    FROM ({VALIDATION_EXAMPLES})
    UNION ALL
    SELECT 'candidates', impression_prop_id, row_number() OVER (ORDER BY impression_prop_id) - 1
    FROM ({CANDIDATE_CATALOG}))
"""

TFRECORD_EXPORT = f"""
SELECT * REPLACE (search_timestamp::varchar AS search_timestamp) FROM (
    SELECT 'train' AS dataset, * FROM ({TRAIN_EXAMPLES})
    UNION ALL BY NAME SELECT 'val' AS dataset, * FROM ({VALIDATION_EXAMPLES}))
"""

DATASET_SUMMARY = f"""
SELECT {expand_template("@", PROPERTY_CATEGORICALS)}, coalesce(train_rows, 0) AS train_rows, coalesce(val_rows, 0) AS val_rows,
       idx, sampling_prob
FROM ({CANDIDATE_CATALOG})
LEFT JOIN ({SAMPLING_PROBABILITY}) USING (impression_prop_id)
LEFT JOIN (SELECT impression_prop_id, count(*) AS val_rows FROM ({VALIDATION_EXAMPLES}) GROUP BY 1)
    USING (impression_prop_id)
LEFT JOIN ({VOCABULARY_INDEX}) ON feature = 'impression_prop_id' AND token = impression_prop_id
"""

PARSED_LINES = f"""
SELECT * EXCLUDE (cells), len(cells) <> 16 OR search_id IS NULL OR
       {" OR ".join(f"({name} IS NULL AND cells[{i}] <> '')" for i, name in enumerate(SEARCH_LOG_SCHEMA, 1))} AS malformed
FROM (
    SELECT *, {", ".join(f"{_parse_cell_sql(i, dtype)} AS {name}" for i, (name, dtype) in enumerate(SEARCH_LOG_SCHEMA.items(), 1))}
    FROM (SELECT file_name, string_split(line_text, chr(9)) AS cells FROM search_log_lines
          WHERE line_text NOT IN ('', concat_ws(chr(9), {expand_template("'@'", SEARCH_LOG_SCHEMA)}))))
"""

"""DuckDB reference queries for the search log and dataset diagnostics."""

from staymatch.plans.preparation_sql import (
    ALL_EXAMPLES,
    CANDIDATE_CATALOG,
    IMPRESSION_FEATURES,
    IS_COMPLETE,
    SAMPLING_PROBABILITY,
    IMPRESSION_RECORDS,
    TRAIN_EXAMPLES,
    TRAIN_TOKENS,
    VOCABULARY_INDEX,
    expand_template,
    unpivot_categoricals_sql,
)
from staymatch.schema import (
    AMENITIES,
    PROPERTY_ATTRIBUTES,
    EXAMPLE_SCHEMA,
    NUMERICS,
    PROPERTY_CATEGORICALS,
)

TOP_CLICKED_PROPERTIES = f"""
SELECT row_number() OVER (ORDER BY train_rows DESC, impression_prop_id)::int AS place,
       {expand_template("@", PROPERTY_CATEGORICALS)}, train_rows, sampling_prob
FROM ({SAMPLING_PROBABILITY}) JOIN ({CANDIDATE_CATALOG}) USING (impression_prop_id) QUALIFY place <= 20
"""

NULL_PROFILE = f"SELECT avg((COLUMNS(*) IS NULL)::int) FROM ({IMPRESSION_FEATURES})"

LOG_QUALITY_REPORT = f"""
WITH logged AS (
    SELECT search_timestamp::date AS event_date, count(*) AS log_rows, count(DISTINCT search_id) AS searches,
           count(*) FILTER (checkin_date IS NULL) AS no_checkin,
           count(*) FILTER (checkin_date IS NOT NULL AND coalesce(impressions, '') = '') AS no_impressions
    FROM search_log GROUP BY 1),
unpacked AS (
    SELECT search_timestamp::date AS day, count(*) AS records, count(*) FILTER (len(fields) <> 11) AS wrong_width,
           count(*) FILTER (impression_prop_id IS NULL) AS no_property,
           count(*) FILTER (impression_prop_id IS NOT NULL AND listed = 0) AS no_amenities,
           sum(greatest(listed - 1, 0))::bigint AS extra_rows
    FROM (SELECT *, (SELECT count(*) FROM amenities WHERE prop_id = impression_prop_id) AS listed
          FROM ({IMPRESSION_RECORDS}))
    GROUP BY 1)
SELECT logged.*, {expand_template("coalesce(@, 0) AS @", ("records", "wrong_width", "no_property", "no_amenities", "extra_rows"))}
FROM logged LEFT JOIN unpacked ON event_date IS NOT DISTINCT FROM day
"""

PROPERTY_VARIANTS = f"""
SELECT {expand_template("@", PROPERTY_CATEGORICALS + AMENITIES)}, count(*) AS impressions FROM ({IMPRESSION_FEATURES}) GROUP BY ALL
"""

SPLIT_SIZES_BY_CUTOFF = f"""
WITH taken AS (SELECT * FROM ({IMPRESSION_FEATURES}) WHERE clicked = 1 AND event_date IS NOT NULL)
SELECT cutoff, count(*) FILTER (event_date < cutoff) AS train_rows,
       count(DISTINCT coalesce(impression_prop_id::varchar, '')) FILTER (event_date < cutoff) AS train_properties,
       count(*) FILTER (event_date >= cutoff) AS validation_clicks,
       count(DISTINCT search_id) FILTER (event_date >= cutoff) AS validation_searches,
       count(DISTINCT search_id) FILTER (event_date < cutoff) + validation_searches - count(DISTINCT search_id)
           AS shared_searches
FROM taken, (SELECT DISTINCT event_date AS cutoff FROM taken) GROUP BY cutoff
"""

_MOMENT_AGGREGATES = "'@' AS feature, count(@) AS n, avg(@::double) AS mean, var_pop(@::double) AS variance"

FEATURE_MOMENTS = f"""
WITH train AS MATERIALIZED ({TRAIN_EXAMPLES}) {expand_template(f"SELECT {_MOMENT_AGGREGATES} FROM train", NUMERICS, " UNION ALL ")}
"""

SORTED_TRAIN_BATCHES = f"""
SELECT *, (row_number() OVER (ORDER BY {expand_template("@", EXAMPLE_SCHEMA)}) - 1) // 2048 AS batch_id
FROM ({TRAIN_EXAMPLES}) WHERE {IS_COMPLETE}
"""

BATCH_FEATURE_MOMENTS = f"""
WITH batched AS MATERIALIZED ({SORTED_TRAIN_BATCHES})
{expand_template(f"SELECT batch_id, {_MOMENT_AGGREGATES} FROM batched GROUP BY batch_id", NUMERICS, " UNION ALL ")}
"""

VOCABULARY_COVERAGE = f"""
WITH examples AS MATERIALIZED ({ALL_EXAMPLES}), candidates AS MATERIALIZED ({CANDIDATE_CATALOG}),
looked_up AS (
    {unpivot_categoricals_sql("examples", "dataset,", split_words=False)}
    UNION ALL {expand_template("SELECT 'candidates', '@', @ FROM candidates", PROPERTY_CATEGORICALS, " UNION ALL ")})
SELECT dataset, feature, count(*) AS lookups, count(*) FILTER (idx IS NULL) AS unknown_lookups,
       count(DISTINCT token) FILTER (idx IS NULL) AS unknown_values, unknown_lookups / lookups AS unknown_share
FROM looked_up LEFT JOIN ({VOCABULARY_INDEX}) USING (feature, token) GROUP BY dataset, feature
"""

_SKEW_TEMPLATE = """
SELECT '@' AS feature, count(*) AS examples, count(*) FILTER (t.@ <> c.@) AS text_differs,
       count(*) FILTER (TRY_CAST(t.@ AS double) IS DISTINCT FROM TRY_CAST(c.@ AS double)) AS value_differs,
       avg(abs(TRY_CAST(t.@ AS double) - TRY_CAST(c.@ AS double))) AS mean_gap
FROM train t JOIN candidates c USING (impression_prop_id)
"""

CATALOG_TRAIN_SKEW = f"""
WITH train AS MATERIALIZED ({TRAIN_EXAMPLES}), candidates AS MATERIALIZED ({CANDIDATE_CATALOG})
{expand_template(_SKEW_TEMPLATE, PROPERTY_ATTRIBUTES, " UNION ALL ")}
"""

VOCABULARY_SIZES = f"""
SELECT feature, count(*) AS occurrences, count(DISTINCT token) AS distinct_tokens FROM ({TRAIN_TOKENS}) GROUP BY feature
"""

TSV_TYPE_INFERENCE = """
WITH headers AS (SELECT file_name, arg_min(line_text, line_no) AS header FROM search_log_lines GROUP BY file_name),
names AS (
    SELECT *, unnest(string_split(header, chr(9))) AS column_name,
           generate_subscripts(string_split(header, chr(9)), 1)::int AS column_no
    FROM headers),
cells AS (
    SELECT file_name, column_no, column_name,
           CASE WHEN line_text <> header THEN nullif(string_split(line_text, chr(9))[column_no], '') END AS cell
    FROM names JOIN search_log_lines USING (file_name)),
judged AS (
    SELECT *, regexp_full_match(cell, '[+-]?[0-9]+') AS whole,
           regexp_matches(cell, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(cell[:10] AS date) IS NOT NULL AS dated
    FROM cells)
SELECT file_name, column_no, column_name, count(cell) AS filled_cells,
       CASE count(cell)
           WHEN 0 THEN 'string'
           WHEN count(TRY_CAST(cell AS int)) FILTER (whole) THEN 'int'
           WHEN count(TRY_CAST(cell AS bigint)) FILTER (whole) THEN 'bigint'
           WHEN count(*) FILTER (regexp_full_match(cell, '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?')) THEN 'double'
           WHEN count(*) FILTER (dated AND length(cell) = 10) THEN 'date'
           WHEN count(*) FILTER (
               dated AND regexp_full_match(cell[11:], '( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]{1,6})?)?')
           ) THEN 'timestamp'
           ELSE 'string'
       END AS inferred_type
FROM judged GROUP BY file_name, column_no, column_name
"""

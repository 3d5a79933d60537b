"""DuckDB reference queries that compute the expected output of the incremental jobs from scratch."""

from staymatch.plans.preparation_sql import (
    CANDIDATE_CATALOG,
    PARSED_LINES,
    SAMPLING_PROBABILITY,
    VALIDATION_CLICKS,
    VOCABULARY_INDEX,
    unpivot_categoricals_sql,
)

VOCABULARY_EXTEND = f"""
WITH vocabulary AS MATERIALIZED ({VOCABULARY_INDEX}), later AS MATERIALIZED ({VALIDATION_CLICKS}),
added AS (
    SELECT feature, token, min(event_date) AS added_on
    FROM ({unpivot_categoricals_sql("later", "event_date,")}) ANTI JOIN vocabulary USING (feature, token)
    WHERE token <> '' GROUP BY feature, token)
SELECT *, NULL::date AS added_on FROM vocabulary
UNION ALL
SELECT feature, token, (SELECT count(*) FROM vocabulary WHERE feature = added.feature)
           + row_number() OVER (PARTITION BY feature ORDER BY added_on, token), added_on
FROM added
"""

LATE_DELIVERY_MERGE = f"""
WITH whole_log AS MATERIALIZED (
    SELECT * FROM search_log
    UNION ALL SELECT * EXCLUDE (file_name, malformed) FROM ({PARSED_LINES}) WHERE NOT malformed),
earlier AS ({CANDIDATE_CATALOG}),
merged AS ({CANDIDATE_CATALOG.replace("search_log", "whole_log")}),
counted AS ({SAMPLING_PROBABILITY.replace("search_log", "whole_log")})
SELECT merged.*, coalesce(train_rows, 0) AS train_rows, coalesce(sampling_prob, 0) AS sampling_prob,
       CASE WHEN earlier.impression_prop_id IS NULL THEN 'inserted' WHEN earlier = merged THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM merged LEFT JOIN earlier USING (impression_prop_id) LEFT JOIN counted USING (impression_prop_id)
"""

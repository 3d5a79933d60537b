"""Naive DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

_LOWER_CASE = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
_CASE_FOLDED_DOCS = f"SELECT doc_id, translate(coalesce(text, ''), {_LOWER_CASE}) AS text FROM documents"

EXACT_DUPLICATE_GROUPS = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM ({_CASE_FOLDED_DOCS})
WINDOW copies AS (PARTITION BY text)
"""

NEAR_DUPLICATE_COMPONENTS = rf"""
WITH RECURSIVE
words AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM ({_CASE_FOLDED_DOCS})),
placed AS (
    SELECT doc_id, len(words) AS n_words, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM words
),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER following_words AS shingle
    FROM placed
    WINDOW following_words AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n_words - 4, 1)
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
pairs AS (
    SELECT one.doc_id, other.doc_id AS other_id, count(*) AS shared
    FROM shingles AS one JOIN shingles AS other USING (shingle) GROUP BY ALL
),
links AS (
    SELECT one.doc_id, other_id
    FROM pairs JOIN sizes AS one USING (doc_id) JOIN sizes AS other ON other.doc_id = other_id
    WHERE 100 * shared >= 80 * (one.n_shingles + other.n_shingles - shared)
),
reached AS (
    SELECT doc_id, doc_id AS source FROM documents
    UNION SELECT other_id, source FROM reached JOIN links USING (doc_id) WHERE source < other_id
)
SELECT doc_id, n_shingles, min(source) AS component_id FROM reached JOIN sizes USING (doc_id) GROUP BY ALL
"""

"""Brute-force DuckDB reference queries for the three deduplication operators. Ids must be unique and non-null."""

_COMPONENTS = """
reached(id, other) AS (
    SELECT id, id FROM links
    UNION
    SELECT links.id, reached.other FROM links JOIN reached ON links.other = reached.id AND reached.other < links.id
),
components AS (SELECT id, min(other) AS component_id FROM reached GROUP BY id),
degrees AS (SELECT id, count(*) AS n_links FROM links GROUP BY id)
"""

SUFFIX_ARRAY_DEDUP = """
WITH texts AS (SELECT doc_id, encode(coalesce(text, '')) AS raw FROM documents),
windows AS (
    SELECT doc_id, start, raw[start + 1:start + 50] AS content
    FROM (SELECT doc_id, raw, unnest(range(octet_length(raw) - 49)) AS start FROM texts)
),
repeats AS (SELECT doc_id, start FROM windows QUALIFY min(doc_id) OVER (PARTITION BY content) < doc_id),
stretches AS (
    SELECT *, coalesce(lag(start) OVER (PARTITION BY doc_id ORDER BY start) + 50, 0) AS kept_from
    FROM (SELECT *, true AS is_repeat FROM repeats UNION ALL SELECT doc_id, octet_length(raw), false FROM texts)
    QUALIFY start > kept_from OR kept_from = 0
),
results AS (
    SELECT doc_id, any_value(octet_length(raw)) AS n_bytes, count(*) FILTER (is_repeat) AS n_spans,
        unhex(string_agg(hex(raw[kept_from + 1:start]), '' ORDER BY start)) AS kept
    FROM stretches JOIN texts USING (doc_id)
    GROUP BY doc_id
)
SELECT doc_id, n_bytes, n_bytes - octet_length(kept) AS n_removed, n_spans, sha256(kept) AS kept_sha256 FROM results
"""

JACCARD_JOIN = rf"""
WITH RECURSIVE lowered AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents
),
words AS (
    SELECT doc_id AS id, len(parts) AS n_words, unnest(parts) AS word, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS parts FROM lowered)
),
shingles AS MATERIALIZED (
    SELECT DISTINCT id,
        string_agg(word, ' ') OVER (PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM words
    QUALIFY place <= greatest(n_words - 4, 1)
),
sizes AS MATERIALIZED (SELECT id, count(*) AS size FROM shingles GROUP BY id),
meetings AS (
    SELECT ours.id, theirs.id AS other, count(*) AS shared
    FROM shingles ours JOIN shingles theirs ON ours.shingle = theirs.shingle AND ours.id <> theirs.id
    GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT meetings.id, other
    FROM meetings JOIN sizes ours ON ours.id = meetings.id JOIN sizes theirs ON theirs.id = other
    WHERE 100 * shared >= 75 * (ours.size + theirs.size - shared)
),
{_COMPONENTS}
SELECT id AS doc_id, coalesce(size, 0) AS n_shingles, coalesce(component_id, id) AS component_id,
    coalesce(n_links, 0) AS n_links
FROM (SELECT doc_id AS id FROM documents)
LEFT JOIN sizes USING (id) LEFT JOIN components USING (id) LEFT JOIN degrees USING (id)
"""

EMBEDDING_DEDUP = f"""
WITH RECURSIVE vectors AS MATERIALIZED (
    SELECT vec_id AS id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(value), false) FOR value IN embedding])
        AND list_bool_or([value <> 0 FOR value IN embedding])
),
links AS MATERIALIZED (
    SELECT ours.id, theirs.id AS other
    FROM vectors ours JOIN vectors theirs ON ours.id <> theirs.id
    WHERE CASE WHEN len(ours.vector) = len(theirs.vector)
        THEN list_cosine_similarity(ours.vector, theirs.vector) >= 0.95 END
),
{_COMPONENTS}
SELECT id AS vec_id, coalesce(n_links, 0) AS n_links, coalesce(component_id, id) AS component_id,
    coalesce(component_id, id) = id AS kept
FROM (SELECT vec_id AS id FROM embeddings) LEFT JOIN components USING (id) LEFT JOIN degrees USING (id)
"""

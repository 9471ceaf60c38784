"""Brute-force DuckDB SQL reference implementations of the deduplication queries. Input ids must be unique."""

_COMPONENTS_CTE = """
reached(id, other) AS (
    SELECT id, id FROM members
    UNION
    SELECT reached.id, links.other FROM reached JOIN links ON reached.other = links.id
),
components AS (
    SELECT id, min(other) AS component_id, (SELECT count(*) FROM links WHERE links.id = reached.id) AS n_links
    FROM reached GROUP BY id
)"""

SHINGLE_COMPONENTS = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id AS id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
members AS (
    SELECT id, list_distinct([
        concat_ws(' ', words[place], words[place + 1], words[place + 2])
        FOR place IN generate_series(1, greatest(len(words) - 2, least(len(words), 1)))
    ]) AS shingles
    FROM worded
),
postings AS (SELECT id, len(shingles) AS size, unnest(shingles) AS shingle FROM members),
links AS MATERIALIZED (
    SELECT one.id, two.id AS other
    FROM postings one JOIN postings two ON one.shingle = two.shingle AND one.id != two.id
    GROUP BY one.id, two.id, one.size, two.size
    HAVING 100 * count(*) >= 90 * (one.size + two.size - count(*))
),{_COMPONENTS_CTE}
SELECT id AS doc_id, len(shingles) AS n_shingles, component_id, n_links FROM members JOIN components USING (id)
"""

COSINE_COMPONENTS = f"""
WITH RECURSIVE members AS (SELECT vec_id AS id, label, embedding::DOUBLE[] AS vector FROM embeddings),
usable AS MATERIALIZED (
    SELECT * FROM members
    WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector) AND len([x FOR x IN vector IF x != 0]) > 0
),
links AS MATERIALIZED (
    SELECT one.id, two.id AS other
    FROM usable one JOIN usable two ON one.label = two.label AND one.id != two.id
    WHERE CASE WHEN len(one.vector) = len(two.vector) THEN list_cosine_similarity(one.vector, two.vector) >= 0.98 END
),{_COMPONENTS_CTE}
SELECT id AS vec_id, n_links, component_id, id = component_id AS kept FROM components
"""

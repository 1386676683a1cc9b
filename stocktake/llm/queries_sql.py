"""Brute-force DuckDB reference queries for the corpus jobs whose full output can be expressed in SQL."""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS w
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(w[i:i + 3], ' ') FOR i IN range(1, greatest(len(w) - 2, 2))]) AS s
    FROM words WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(s) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), links AS (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
          FROM shingles a JOIN shingles b USING (s) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.n + b.n - common)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, links.other FROM reached JOIN links ON reached.other = links.one
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n"""

SIMILAR_VECTOR_GROUPS = """
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
), links AS (
    SELECT a.vec_id AS one, b.vec_id AS other FROM usable a JOIN usable b ON len(a.v) = len(b.v)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.v, b.v) >= 0.95
), reached AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION SELECT vec_id, links.other FROM reached JOIN links ON reached.other = links.one
)
SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id) AS n_links, min(other) AS component_id,
    vec_id = min(other) AS kept
FROM reached GROUP BY vec_id"""

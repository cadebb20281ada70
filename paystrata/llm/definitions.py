"""Reference definitions in DuckDB SQL for the corpus queries that can be fully expressed in SQL."""

NEAREST_EMBEDDINGS_SQL = """
WITH rounded AS (
    SELECT vec_id, [CAST(floor(64 * CAST(x AS DOUBLE)) AS BIGINT) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_sum([p[1] * p[2] FOR p IN list_zip(q.vector, c.vector)]) AS score
    FROM rounded q JOIN rounded c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id,
    CAST(row_number() OVER (PARTITION BY query_id ORDER BY coalesce(score, 0) DESC, vec_id) AS INTEGER) AS rank,
    vec_id, CAST(coalesce(score, 0) AS BIGINT) AS score
FROM scored
QUALIFY rank <= 20
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, url, coalesce(html, '') AS payload FROM pages
), referring AS (
    SELECT *, CASE WHEN strlen(payload) >= 1000 THEN nullif(max(page_id) OVER same, page_id) END AS refers_to
    FROM payloads
    WINDOW same AS (PARTITION BY payload)
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM referring
"""

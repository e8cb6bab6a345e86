"""DuckDB reference SQL that computes expected query results for the tests."""

ARCHIVED_PAGE_RECORDS_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY coalesce(html, '')) AS greatest
    FROM pages
), judged AS (
    SELECT *, strlen(payload) >= 1000 AND page_id < greatest AS revisits FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN revisits THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN revisits THEN greatest END AS refers_to
FROM judged
"""

"""DuckDB equivalents of the functions in `queries` that can be expressed in SQL."""

EXACT_DEDUP_SQL = """
    SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
        doc_id = max(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
    WINDOW copies AS (PARTITION BY text)"""

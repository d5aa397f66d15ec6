"""DuckDB queries for the corpus results that can be expressed exactly in SQL. They read from a `documents` view."""

_NORMALIZED_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EXACT_DUPLICATES_SQL = f"""
    SELECT
        doc_id,
        max(doc_id) OVER equal_texts AS keep_id,
        count(*) OVER equal_texts AS group_size,
        row_number() OVER (PARTITION BY folded ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
        sha256(folded) AS text_sha256
    FROM (SELECT doc_id, {_NORMALIZED_TEXT_SQL} AS folded FROM documents)
    WINDOW equal_texts AS (PARTITION BY folded)
"""

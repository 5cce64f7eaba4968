"""DuckDB SQL reference implementations of selected corpus queries."""

from string import ascii_lowercase, ascii_uppercase

_LOWER_TEXT = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"

EXACT_COPIES = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = keep_id AS kept, sha256(form) AS text_sha256
FROM (SELECT doc_id, {_LOWER_TEXT} AS form FROM documents)
WINDOW copies AS (PARTITION BY form)
"""

NEAR_COPIES = rf"""
WITH RECURSIVE
worded AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents
),
numbered AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM worded
),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER text, lead(word, 2) OVER text) AS s
    FROM numbered
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place < greatest(n_words - 2, 1)
),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
links AS MATERIALIZED (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b ON a.s = b.s AND a.doc_id <> b.doc_id
        GROUP BY ALL
    )
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.n + b.n - shared)
),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON reached = one
)
SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(reached) AS component_id,
       doc_id = min(reached) AS kept
FROM reach LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id
"""

ARCHIVED_PAGES = f"""
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(list_transform(range(32), lambda i: '{ascii_uppercase}234567'[
           1 + (('0x' || substr(sha1(payload), 1 + i // 4 * 5, 5))::BIGINT >> (15 - i % 4 * 5) & 31)
       ]), '') AS payload_digest,
       IF(page_id = response_id, 'response', 'revisit') AS record_type,
       nullif(response_id, page_id) AS refers_to, NULL::VARCHAR AS error
FROM (
    SELECT page_id, coalesce(html, '') AS payload,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response_id
    FROM pages
)
"""

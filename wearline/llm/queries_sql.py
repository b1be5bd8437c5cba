"""Exact reference implementations of some corpus queries in DuckDB SQL, written for clarity."""

EXACT_DUPLICATE_GROUPS = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = keep_id AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT doc_id, unnest(list_distinct(list_transform(
        range(1, greatest(len(words) - 2, 2)), lambda i: array_to_string(words[i:i + 3], ' ')
    ))) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), sized AS (
    FROM shingles JOIN sizes USING (doc_id)
), links AS (
    SELECT one.doc_id AS source, other.doc_id AS target
    FROM sized AS one JOIN sized AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.n_shingles, other.n_shingles
    HAVING 100 * count(*) >= 80 * (one.n_shingles + other.n_shingles - count(*))
), reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, target FROM reachable JOIN links ON reached = source
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = component_id AS kept
FROM reachable JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""

_TEN_BYTE_SUBSTRING = " || ".join(
    f"lead(byte, {offset}) OVER along" for offset in range(10)
)
_FIFTY_BYTE_SUBSTRING = " || ".join(
    f"lead(ten, {offset}) OVER along" for offset in range(0, 50, 10)
)
_POSITION_WINDOW = "WINDOW along AS (PARTITION BY doc_id ORDER BY place)"

REPEATED_PASSAGES = f"""
WITH contents AS (
    SELECT doc_id, regexp_extract_all(hex(encode(coalesce(text, ''))), '..') AS bytes FROM documents
), positions AS (
    SELECT doc_id, unnest(bytes) AS byte, unnest(range(len(bytes))) AS place FROM contents
), strings AS (
    SELECT doc_id, byte, place, {_FIFTY_BYTE_SUBSTRING} AS string
    FROM (SELECT *, {_TEN_BYTE_SUBSTRING} AS ten FROM positions {_POSITION_WINDOW}) {_POSITION_WINDOW}
), starts AS (
    SELECT doc_id, byte, place, coalesce(doc_id > first_id, false) AS is_repeat
    FROM strings
    LEFT JOIN (SELECT string, min(doc_id) AS first_id FROM strings GROUP BY string) USING (string)
), covered AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone
    FROM starts
), runs AS (
    SELECT *, gone AND NOT lag(gone, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens
    FROM covered
)
SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (gone) AS n_removed,
    count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT gone), '')))
        AS kept_sha256
FROM documents LEFT JOIN runs USING (doc_id) GROUP BY doc_id
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
        min(page_id) OVER (PARTITION BY payload) AS first,
        CAST(CAST(unhex(sha1(payload)) AS BIT) AS VARCHAR) AS bits
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(list_transform(range(1, 160, 5), lambda i:
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + CAST('0b' || bits[i:i + 4] AS INTEGER)]
    ), '') AS payload_digest,
    if(page_id = first, 'response', 'revisit') AS record_type, nullif(first, page_id) AS refers_to
FROM payloads
"""

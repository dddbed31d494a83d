"""DuckDB reference queries that tests use to verify the output of selected jobs. They are not designed to scale."""

REPEATED_BYTES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(hex(coalesce(text, '')), '..') AS octets FROM documents
),
places AS (
    SELECT doc_id, unnest(octets) AS octet, generate_subscripts(octets, 1) AS place FROM texts
),
windows AS (
    SELECT *, string_agg(octet, '') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 49 FOLLOWING)
                  AS content
    FROM places
),
judged AS (
    SELECT *, length(content) = 100 AND doc_id > min(doc_id) OVER (PARTITION BY content) AS repeats FROM windows
),
marked AS (
    SELECT *, bool_or(repeats) OVER (in_order ROWS 49 PRECEDING) AS removed,
           bool_or(repeats) OVER (in_order ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS follows_removed
    FROM judged WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(octet) AS n_bytes, count(*) FILTER (removed) AS n_removed,
       count(*) FILTER (removed AND follows_removed IS NOT TRUE) AS n_spans,
       sha256(unhex(coalesce(string_agg(octet, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark
    )
),
sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM texts WHERE is_item AND len(words) > 0
),
windows AS (
    SELECT is_item, id, size, unnest(range(1, len(words) - size + 2)) AS start,
           unnest(list_transform(range(1, len(words) - size + 2), lambda i: words[i:i + size - 1])) AS content
    FROM texts, sizes WHERE NOT is_item OR size = least(len(words), 10)
),
hits AS (
    SELECT own.id, item.id::VARCHAR AS item_id, unnest(range(own.start, own.start + own.size)) AS place
    FROM windows own JOIN windows item USING (content) WHERE item.is_item AND NOT own.is_item
)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
       count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item
GROUP BY id
"""

WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, text FROM benchmark
),
split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
),
sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM split WHERE item_id NOTNULL AND len(words) > 0
),
windows AS (
    SELECT doc_id, item_id, size, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([array_to_string(words[i:i + size - 1], ' ')
                   FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM split
    JOIN sizes ON item_id ISNULL OR size = least(len(words), 10)
),
covered AS (
    SELECT own.doc_id, item.item_id, unnest(range(own.start, own.start + own.size)) AS place
    FROM windows own
    JOIN windows item USING (passage)
    WHERE own.item_id ISNULL AND item.item_id NOTNULL
),
found AS (
    SELECT doc_id, count(DISTINCT place) AS hits, list_sort(list(DISTINCT item_id)) AS items
    FROM covered
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hits, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM split
LEFT JOIN found USING (doc_id)
WHERE item_id ISNULL

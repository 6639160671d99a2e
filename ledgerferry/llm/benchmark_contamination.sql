WITH texts AS (
    SELECT doc_id, NULL AS item_id, text, false AS is_item FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, text, true FROM benchmark
),
split AS (
    SELECT doc_id, item_id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
),
item_windows AS (
    SELECT DISTINCT item_id, least(len(words), 10) AS width, words[place:place + 9] AS phrase
    FROM (SELECT *, generate_subscripts(words, 1) AS place FROM split WHERE is_item)
    WHERE place = 1 OR place + 9 <= len(words)
),
upcoming AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS next_words
    FROM (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM split WHERE NOT is_item
    )
),
hit_words AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS place
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM item_windows)) AS tried FROM upcoming)
    JOIN item_windows ON tried = width AND next_words[1:tried] = phrase
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
WHERE NOT is_item

WITH lines AS (
    SELECT doc_id, source, place, line, regexp_replace(line, '^[\s\v]+|[\s\v]+$', '', 'g') AS bare
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents WHERE text != '')
    )
),
shared AS (
    SELECT bare, true AS is_shared FROM lines WHERE bare != ''
    GROUP BY bare HAVING count(DISTINCT [source]) >= 5
),
cleaned AS (
    SELECT doc_id, count(*) AS n_lines, count(is_shared) AS n_removed,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (is_shared IS NULL), '') AS kept
    FROM lines LEFT JOIN shared USING (bare) GROUP BY doc_id
)
SELECT doc_id, coalesce(kept, text) AS text, coalesce(n_lines, 0) AS n_lines,
    coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN cleaned USING (doc_id)

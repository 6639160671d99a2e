-- Error lines grouped by what remains without values and numbers.
WITH masked AS (
    SELECT *, regexp_replace(regexp_replace(line, '"[^"]*"', '?', 'g'), '[0-9]+', '#', 'g') AS text
    FROM (SELECT DISTINCT * FROM load_log)
    WHERE regexp_matches(line, '(?i)KABOOM|\b(ERROR|FATAL)\b')
)
SELECT translate(trim(regexp_replace(text, '[[:space:]]+', ' ', 'g'), ' '),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS signature,
    count(*) AS n_lines, count(DISTINCT load_id) AS n_loads, count(DISTINCT db_name) AS n_databases,
    min(logged_at) AS first_seen, max(logged_at) AS last_seen
FROM masked
GROUP BY ALL

-- The loader's figures for each table: over all loads, and the latest.
WITH split AS (
    SELECT *, regexp_extract_all(line, '[^[:space:]]+') AS fields
    FROM (SELECT DISTINCT * FROM load_log)
),
summaries AS (
    SELECT *, substr(fields[1], length(db_name) + 2) AS table_name,
        list_transform(fields[2:4], lambda field: try_cast(field AS BIGINT)) AS figures
    FROM split
    WHERE starts_with(fields[1], db_name || '.') AND table_name <> ''
        AND regexp_full_match(array_to_string(fields[2:4], ' '), '([0-9]{1,15} ){2}[0-9]{1,15}')
)
SELECT db_name, table_name, count(DISTINCT load_id) OVER same_table AS n_loads,
    count(DISTINCT load_id) FILTER (figures[1] > 0) OVER same_table AS loads_with_errors,
    max(figures[3]) OVER same_table AS max_imported, load_id AS last_load_id,
    figures[1] AS last_errors, figures[2] AS last_read, figures[3] AS last_imported
FROM summaries
WINDOW same_table AS (PARTITION BY db_name, table_name)
QUALIFY row_number() OVER (same_table ORDER BY logged_at DESC, load_id DESC, line_no DESC) = 1

-- Defaults applied, skipped and failed per MySQL table.
WITH outcomes AS (
    SELECT *,
        translate(column_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name,
        CASE WHEN contains(lower(extra), 'auto_increment') OR column_default IS NULL
                OR starts_with(column_default, 'nextval(') THEN 'skipped'
            WHEN table_type = 'BASE TABLE' THEN 'applied'
            ELSE 'failed' END AS outcome
    FROM catalog_columns
    WHERE engine = 'mysql'
)
SELECT db_name, table_name,
    count(*) FILTER (outcome = 'applied') AS n_applied,
    count(*) FILTER (outcome = 'skipped') AS n_skipped,
    count(*) FILTER (outcome = 'failed') AS n_failed,
    coalesce(string_agg(name, ', ' ORDER BY ordinal_position) FILTER (outcome = 'applied'), '')
        AS applied_columns
FROM outcomes
GROUP BY ALL

-- Cleaned names, and which of them collide.
WITH cleaned AS (
    SELECT db_name, table_name, ordinal_position,
        coalesce(nullif(regexp_replace(db_name, '\W', '', 'g'), ''), 'unnamed') AS clean_db,
        lower(coalesce(nullif(regexp_replace(table_name, '\W', '', 'g'), ''), 'unnamed'))
            AS clean_table,
        lower(coalesce(nullif(regexp_replace(column_name, '\W', '', 'g'), ''), 'unnamed'))
            AS clean_column
    FROM catalog_columns
)
SELECT *, count(DISTINCT table_name) OVER (PARTITION BY db_name, clean_table) > 1 AS table_collides,
    count(*) OVER (PARTITION BY db_name, table_name, clean_column) > 1 AS column_collides
FROM cleaned

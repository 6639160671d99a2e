-- Columns and tables with a default per MySQL database.
SELECT db_name, count(*) AS n_columns, count(*) FILTER (carries) AS columns_with_default,
    count(DISTINCT table_name) FILTER (carries) AS tables_with_default
FROM (
    SELECT *, column_default IS NOT NULL
        AND NOT contains(lower(coalesce(extra, '')), 'auto_increment') AS carries
    FROM catalog_columns
    WHERE engine = 'mysql'
)
GROUP BY ALL

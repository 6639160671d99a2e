-- Source and staging records per listed table.
WITH listed AS (
    SELECT DISTINCT db_name, table_name FROM catalog_columns
    WHERE starts_with(table_name, 'llx_') AND (engine = 'mysql' OR (table_type = 'BASE TABLE'
        AND table_schema NOT IN ('pg_catalog', 'information_schema', 'pg_toast')))
),
counts AS (
    SELECT db_name, table_name, count(*) FILTER (side = 'source') AS source_rows,
        count(*) FILTER (side = 'staging') AS staging_rows
    FROM listed LEFT JOIN dump_rows USING (db_name, table_name)
    GROUP BY ALL
)
SELECT *, source_rows = staging_rows AS counts_match FROM counts

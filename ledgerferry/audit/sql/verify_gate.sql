-- Whether the staging copy of each database may go live.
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
),
totals AS (
    SELECT db_name, count(*) AS n_tables, sum(c.source_rows)::BIGINT AS source_rows,
        sum(c.staging_rows)::BIGINT AS staging_rows,
        coalesce(list(
            format('{} (source={} staging={})', table_name, c.source_rows, c.staging_rows)
            ORDER BY table_name
        ) FILTER (c.source_rows <> c.staging_rows), []) AS mismatches
    FROM counts c
    GROUP BY ALL
)
SELECT db_name, n_tables, source_rows, staging_rows, len(mismatches) AS n_mismatched,
    concat(array_to_string(mismatches[:5], ', '), if(n_mismatched > 5, '...', '')) AS mismatch_list,
    CASE WHEN n_mismatched > 0 THEN 'mismatch'
        WHEN db_name IN (SELECT db_name FROM dump_rows WHERE side = 'staging') THEN 'pass'
        ELSE 'empty' END AS verdict
FROM totals

-- Source and staging records per table, with the latest of each.
SELECT db_name, table_name, count(*) FILTER (side = 'source') AS source_rows,
    count(*) FILTER (side = 'staging') AS staging_rows, source_rows - staging_rows AS rows_behind,
    max(read_at) FILTER (side = 'source') AS last_source_at,
    max(read_at) FILTER (side = 'staging') AS last_staging_at
FROM dump_rows
WHERE side IN ('source', 'staging')
GROUP BY db_name, table_name

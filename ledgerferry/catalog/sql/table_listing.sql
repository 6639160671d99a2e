-- The tables that each engine lists for the prefix pattern, in order.
SELECT db_name, table_name, count(*)::INTEGER AS n_columns,
    list(column_name ORDER BY ordinal_position) AS column_names,
    starts_with(table_name, 'llx_') AS literal_prefix,
    (row_number() OVER (PARTITION BY db_name ORDER BY table_name))::INTEGER AS list_position
FROM catalog_columns
WHERE starts_with(table_name, 'llx') AND length(table_name) > 3
    AND (engine = 'mysql' OR (engine = 'pgsql' AND table_type = 'BASE TABLE'
        AND table_schema NOT IN ('pg_catalog', 'information_schema', 'pg_toast')))
GROUP BY db_name, table_name

-- What each hosted database stages, and whether it goes live.
WITH taken AS (
    SELECT db_name, table_name,
        max(ordinal_position) FILTER (engine = 'pgsql' AND contains(column_default, 'nextval'))
            AS key_position
    FROM catalog_columns
    GROUP BY db_name, table_name
    HAVING starts_with(table_name, 'llx_') AND bool_or(table_type = 'BASE TABLE'
        AND table_schema NOT IN ('pg_catalog', 'information_schema', 'pg_toast'))
),
counts AS (
    SELECT db_name, table_name, count(record_id) AS n_source,
        count(vals[key_position]) - count(DISTINCT vals[key_position]) AS n_dropped
    FROM taken
    LEFT JOIN (SELECT * FROM dump_rows WHERE side = 'source') USING (db_name, table_name)
    GROUP BY ALL
)
SELECT db_name, count(*) AS n_tables, sum(n_source)::BIGINT AS source_rows,
    sum(n_source - n_dropped)::BIGINT AS staged_rows,
    count(*) FILTER (n_dropped > 0) AS mismatched_tables, max(n_dropped) = 0 AS published
FROM counts
GROUP BY ALL

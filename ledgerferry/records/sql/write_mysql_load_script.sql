-- The insert statements, of 500 records each, that load PostgreSQL's user tables into MySQL.
WITH tables AS (
    SELECT db_name, table_name, list(ordinal_position ORDER BY ordinal_position) AS positions,
        list(lower(data_type) = 'boolean' ORDER BY ordinal_position) AS is_boolean,
        string_agg('`' || replace(column_name, '`', '``') || '`', ', ' ORDER BY ordinal_position)
            AS names
    FROM catalog_columns
    WHERE engine = 'pgsql' AND table_type = 'BASE TABLE'
        AND table_schema NOT IN ('pg_catalog', 'information_schema', 'pg_toast')
    GROUP BY db_name, table_name
),
written AS (
    SELECT db_name, table_name, names, record_id,
        (row_number() OVER (PARTITION BY db_name, table_name ORDER BY record_id) - 1) // 500 AS batch,
        list_transform(vals, lambda cell, i: CASE
            WHEN cell IS NULL THEN 'NULL'
            WHEN is_boolean[i] AND cell IN ('t', 'f') THEN IF(cell = 't', '1', '0')
            ELSE '''' || cell.replace('\', '\\').replace('''', '\''').replace('"', '\"')
                .replace(chr(0), '\0').replace(chr(10), '\n').replace(chr(13), '\r')
                .replace(chr(26), '\Z') || '''' END) AS literals
    FROM dump_rows JOIN tables USING (db_name, table_name)
    WHERE side = 'source' AND positions = range(1, len(vals) + 1)
)
SELECT db_name, table_name, (batch + 1)::INTEGER AS batch_no, count(*)::INTEGER AS n_rows,
    'INSERT IGNORE INTO `' || replace(table_name, '`', '``') || '` (' || names || ') VALUES '
        || string_agg('(' || array_to_string(literals, ', ') || ')', ', ' ORDER BY record_id)
        AS statement
FROM written
GROUP BY db_name, table_name, names, batch

-- The newest source record of each key.
WITH keyed AS (
    SELECT d.*, d.vals[k.key_position] AS row_key
    FROM dump_rows d
    LEFT JOIN (
        SELECT db_name, table_name, max(ordinal_position) AS key_position
        FROM catalog_columns
        WHERE extra = 'auto_increment' OR contains(column_default, 'nextval')
        GROUP BY ALL
    ) k USING (db_name, table_name)
)
SELECT db_name, table_name, row_key, record_id, read_at, vals
FROM keyed
WHERE side = 'source' AND row_key IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY db_name, table_name, row_key ORDER BY read_at DESC, record_id DESC
) = 1

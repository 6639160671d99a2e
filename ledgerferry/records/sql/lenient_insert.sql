-- The first source record of each key, and all records without a key.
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
SELECT record_id, db_name, table_name, row_key, vals,
    if(row_key IS NULL, 0, count(*) OVER same_key - 1) AS n_ignored
FROM keyed
WHERE side = 'source'
WINDOW same_key AS (PARTITION BY db_name, table_name, row_key)
QUALIFY row_key IS NULL OR record_id = min(record_id) OVER same_key

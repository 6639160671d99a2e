-- New keys for the source records that lack their generated key.
WITH keyed AS (
    SELECT d.*, d.vals[k.key_position] AS row_key
    FROM dump_rows d
    JOIN (
        SELECT db_name, table_name, max(ordinal_position) AS key_position
        FROM catalog_columns
        WHERE extra = 'auto_increment' OR contains(column_default, 'nextval')
        GROUP BY ALL
    ) k USING (db_name, table_name)
),
greatest_keys AS (
    SELECT db_name, table_name,
        max(CASE WHEN regexp_full_match(row_key, '-?[0-9]{1,18}') THEN row_key::BIGINT END)
            AS max_key
    FROM keyed WHERE side = 'source'
    GROUP BY ALL
)
SELECT record_id, db_name, table_name, greatest(max_key, 0)
    + row_number() OVER (PARTITION BY db_name, table_name ORDER BY record_id) AS new_key
FROM keyed JOIN greatest_keys USING (db_name, table_name)
WHERE side = 'source' AND row_key IS NULL

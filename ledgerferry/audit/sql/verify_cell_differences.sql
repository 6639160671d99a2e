-- Cells that differ between the first records of a key on both sides.
WITH keyed AS (
    SELECT d.*, d.vals[k.key_position] AS row_key
    FROM dump_rows d
    LEFT JOIN (
        SELECT db_name, table_name, max(ordinal_position) AS key_position
        FROM catalog_columns
        WHERE extra = 'auto_increment' OR contains(column_default, 'nextval')
        GROUP BY ALL
    ) k USING (db_name, table_name)
),
firsts AS (
    SELECT * FROM keyed
    WHERE row_key IS NOT NULL
    QUALIFY record_id = min(record_id) OVER (PARTITION BY db_name, table_name, row_key, side)
),
places AS (
    SELECT db_name, table_name, row_key,
        unnest(generate_series(1, greatest(len(a.vals), len(b.vals))))::INTEGER AS ordinal_position,
        unnest(a.vals) AS source_value, unnest(b.vals) AS staging_value
    FROM firsts a JOIN firsts b USING (db_name, table_name, row_key)
    WHERE a.side = 'source' AND b.side = 'staging'
)
SELECT db_name, table_name, row_key, ordinal_position, column_name, source_value, staging_value
FROM places LEFT JOIN catalog_columns USING (db_name, table_name, ordinal_position)
WHERE source_value IS DISTINCT FROM staging_value

-- The action that each key needs, and what staging holds afterwards.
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
sides AS (
    SELECT db_name, table_name, row_key,
        first(vals ORDER BY record_id) FILTER (side = 'source') AS wanted,
        list(vals) FILTER (side = 'staging') AS staged
    FROM keyed
    WHERE row_key IS NOT NULL AND side IN ('source', 'staging')
    GROUP BY ALL
)
SELECT db_name, table_name, row_key,
    CASE WHEN staged IS NULL THEN 'insert' WHEN wanted IS NULL THEN 'delete'
        WHEN staged IS NOT DISTINCT FROM [wanted] THEN 'keep' ELSE 'update' END AS action,
    wanted AS vals
FROM sides

-- Where each generated key must resume.
WITH cells AS (
    SELECT c.*, d.record_id, d.vals[c.ordinal_position] AS cell
    FROM catalog_columns c
    LEFT JOIN (SELECT * FROM dump_rows WHERE side = 'source') d USING (db_name, table_name)
),
counters AS (
    SELECT db_name, table_name, ordinal_position FROM catalog_columns
    WHERE engine = 'pgsql' AND starts_with(column_default, 'nextval')
    UNION ALL
    SELECT db_name, table_name, min(ordinal_position) FROM catalog_columns
    WHERE engine = 'mysql' AND extra = 'auto_increment'
    GROUP BY ALL
),
numbers AS (
    SELECT *, CASE WHEN regexp_full_match(cell, '-?[0-9]{1,18}') THEN cell::BIGINT END AS number
    FROM cells JOIN counters USING (db_name, table_name, ordinal_position)
    WHERE starts_with(table_name, 'llx_')
)
SELECT db_name, table_name, ordinal_position, column_name, engine,
    coalesce(max(number), 0) AS max_key,
    if(engine = 'pgsql' AND max_key < 0, 1, max_key + 1) AS next_key,
    count(record_id) - count(number) AS unusable_cells
FROM numbers
GROUP BY db_name, table_name, ordinal_position, column_name, engine

-- Nulls and zero dates in the source cells of required columns.
WITH cells AS (
    SELECT c.*, d.record_id, d.vals[c.ordinal_position] AS cell
    FROM catalog_columns c
    LEFT JOIN (SELECT * FROM dump_rows WHERE side = 'source') d USING (db_name, table_name)
),
judged AS (
    SELECT *, lower(data_type) IN ('date', 'datetime', 'timestamp')
        AND cell IN ('0000-00-00', '0000-00-00 00:00:00') AS is_zero_date
    FROM cells
    WHERE is_nullable <> 'YES' OR extra = 'auto_increment' OR contains(column_default, 'nextval')
)
SELECT db_name, table_name, ordinal_position, column_name, count(record_id) AS n_rows,
    count(record_id) - count(cell) AS null_cells, count(*) FILTER (is_zero_date) AS zero_dates,
    min(record_id) FILTER (cell IS NULL OR is_zero_date) AS first_record_id
FROM judged
GROUP BY ALL

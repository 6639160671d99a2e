-- Each catalog column beside what its source cells hold.
WITH cells AS (
    SELECT c.*, d.record_id, d.vals[c.ordinal_position] AS cell
    FROM catalog_columns c
    LEFT JOIN (SELECT * FROM dump_rows WHERE side = 'source') d USING (db_name, table_name)
)
SELECT db_name, table_name, ordinal_position, column_name, data_type, character_maximum_length,
    is_nullable, column_default, count(record_id) AS n_rows,
    count(record_id) - count(cell) AS null_cells, count(DISTINCT cell) AS distinct_values,
    min(length(cell))::INTEGER AS min_length, max(length(cell))::INTEGER AS max_length
FROM cells
GROUP BY ALL

-- Source records whose cells do not fit their table.
SELECT record_id, db_name, table_name,
    coalesce(n_columns, 0)::INTEGER AS expected_cells, len(vals)::INTEGER AS found_cells,
    CASE WHEN expected_cells = 0 THEN 'unknown_table'
        WHEN found_cells < expected_cells THEN 'too_few_cells'
        WHEN found_cells > expected_cells THEN 'too_many_cells' END AS reason
FROM dump_rows
LEFT JOIN (
    SELECT db_name, table_name, count(*) AS n_columns FROM catalog_columns GROUP BY ALL
) USING (db_name, table_name)
WHERE side = 'source' AND reason IS NOT NULL

-- Staged records that each foreign key checks, and those without a parent.
WITH key_columns AS (
    SELECT *, count(*) OVER (
        PARTITION BY db_name, table_name, constraint_name, referenced_table_name
    ) AS width
    FROM catalog_columns
    WHERE constraint_name IS NOT NULL AND referenced_table_name IS NOT NULL
),
staged AS (SELECT * FROM dump_rows WHERE side = 'staging'),
child_cells AS (
    SELECT k.*, record_id, vals[ordinal_position] AS cell
    FROM key_columns k LEFT JOIN staged USING (db_name, table_name)
),
parent_cells AS (
    SELECT db_name, table_name AS referenced_table_name, column_name AS referenced_column_name,
        record_id AS parent_id, vals[ordinal_position] AS cell
    FROM catalog_columns JOIN staged USING (db_name, table_name)
),
matched AS (
    SELECT DISTINCT record_id, constraint_name, referenced_table_name, true AS has_parent
    FROM child_cells
    JOIN parent_cells USING (db_name, referenced_table_name, referenced_column_name, cell)
    GROUP BY record_id, constraint_name, referenced_table_name, parent_id, width
    HAVING count(DISTINCT ordinal_position) = width
),
children AS (
    SELECT db_name, table_name, constraint_name, referenced_table_name, record_id,
        count(cell) = max(width) AS checked
    FROM child_cells
    GROUP BY ALL
)
SELECT db_name, table_name, constraint_name, referenced_table_name,
    count(*) FILTER (checked) AS checked_rows,
    count(*) FILTER (checked AND has_parent IS NULL) AS orphan_rows,
    min(record_id) FILTER (checked AND has_parent IS NULL) AS first_record_id
FROM children LEFT JOIN matched USING (record_id, constraint_name, referenced_table_name)
GROUP BY ALL

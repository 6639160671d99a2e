-- Each foreign key once, and whether its parent columns exist.
WITH key_columns AS (
    SELECT *, first(referenced_table_name) OVER (
        PARTITION BY db_name, table_name, constraint_name ORDER BY ordinal_position
    ) AS parent_table
    FROM catalog_columns
    WHERE constraint_name IS NOT NULL AND referenced_table_name IS NOT NULL
)
SELECT db_name, table_name, constraint_name,
    list(column_name ORDER BY ordinal_position) AS child_columns, parent_table,
    list(referenced_column_name ORDER BY ordinal_position) AS parent_columns,
    first(update_rule ORDER BY ordinal_position) AS update_rule,
    first(delete_rule ORDER BY ordinal_position) AS delete_rule,
    bool_and(EXISTS (
        SELECT 1 FROM catalog_columns p
        WHERE p.db_name = c.db_name AND p.table_name = c.parent_table
            AND p.column_name = c.referenced_column_name
    )) AS restorable
FROM key_columns c
GROUP BY ALL

-- The PostgreSQL name, type and nullability of each MySQL column.
SELECT db_name, table_name, ordinal_position,
    translate(table_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        AS target_table,
    translate(column_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        AS target_column,
    CASE WHEN kind IN ('bigint', 'date', 'float', 'int') THEN kind
        WHEN kind IN ('smallint', 'tinyint') THEN 'smallint'
        WHEN kind IN ('char', 'enum', 'longtext', 'mediumtext', 'set', 'tinytext', 'varchar')
            THEN 'text'
        WHEN kind = 'blob' THEN 'bytea'
        WHEN kind = 'datetime' THEN 'timestamp'
        WHEN kind = 'decimal' THEN 'numeric'
        WHEN kind = 'double' THEN 'float8' END AS pg_type,
    coalesce(contains(lower(extra), 'auto_increment'), false) AS is_generated,
    is_nullable = 'YES' AND NOT is_generated AS allows_null
FROM (SELECT *, lower(data_type) AS kind FROM catalog_columns WHERE engine = 'mysql')

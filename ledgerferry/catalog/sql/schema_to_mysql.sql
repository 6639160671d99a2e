-- The MySQL type, nullability and key of each PostgreSQL column.
SELECT db_name, table_name, ordinal_position, column_name,
    CASE if(contains(column_default, 'nextval'), 'bigint', lower(data_type))
        WHEN 'bigint' THEN 'BIGINT'
        WHEN 'boolean' THEN 'TINYINT(1)'
        WHEN 'bytea' THEN 'LONGBLOB'
        WHEN 'character' THEN format('CHAR({})', least(character_maximum_length, 255))
        WHEN 'character varying'
            THEN format('VARCHAR({})', least(coalesce(character_maximum_length, 255), 16383))
        WHEN 'date' THEN 'DATE'
        WHEN 'double precision' THEN 'DOUBLE'
        WHEN 'inet' THEN 'VARCHAR(45)'
        WHEN 'integer' THEN 'INT'
        WHEN 'interval' THEN 'VARCHAR(64)'
        WHEN 'numeric' THEN 'DECIMAL(20,8)'
        WHEN 'real' THEN 'FLOAT'
        WHEN 'smallint' THEN 'SMALLINT'
        WHEN 'time without time zone' THEN 'TIME'
        WHEN 'timestamp with time zone' THEN 'DATETIME'
        WHEN 'timestamp without time zone' THEN 'DATETIME'
        WHEN 'uuid' THEN 'VARCHAR(36)'
        ELSE 'LONGTEXT' END AS mysql_type,
    coalesce(contains(column_default, 'nextval'), false) AS is_generated,
    is_nullable = 'YES' AND NOT is_generated AS allows_null,
    is_generated AND row_number() OVER (
        PARTITION BY db_name, table_name, is_generated ORDER BY ordinal_position DESC
    ) = 1 AS is_primary_key
FROM catalog_columns
WHERE engine = 'pgsql'

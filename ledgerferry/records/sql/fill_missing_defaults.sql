-- Absent cells and required nulls that get their MySQL default.
WITH defaults AS (
    SELECT *, lower(regexp_replace(column_default, '^[[:space:]]+|[[:space:]]+$', '', 'g')) AS word
    FROM catalog_columns
    WHERE engine = 'mysql' AND extra IS DISTINCT FROM 'auto_increment' AND word <> 'null'
        AND column_default NOT IN ('0000-00-00', '0000-00-00 00:00:00')
        AND NOT starts_with(column_default, 'nextval(')
)
SELECT record_id, ordinal_position, column_name,
    CASE WHEN ordinal_position NOT BETWEEN 1 AND len(vals) THEN 'absent'
        WHEN vals[ordinal_position] IS NULL AND is_nullable = 'NO' THEN 'null' END AS reason,
    CASE WHEN word = 'now()' OR starts_with(word, 'current_timestamp')
            THEN strftime(read_at, '%Y-%m-%d %H:%M:%S')
        WHEN word = 'current_date' THEN strftime(read_at, '%Y-%m-%d')
        WHEN word = 'current_time' THEN strftime(read_at, '%H:%M:%S')
        ELSE column_default END AS filled_value
FROM dump_rows JOIN defaults USING (db_name, table_name)
WHERE side = 'source' AND reason IS NOT NULL

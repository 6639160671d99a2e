-- The error lines of each load, numbered in order.
SELECT load_id, line_no, db_name,
    regexp_replace(line, '^[ \t\n\r\v\x00]+|[ \t\n\r\v\x00]+$', '', 'g') AS message,
    (row_number() OVER (PARTITION BY load_id ORDER BY line_no))::INTEGER AS error_no,
    error_no <= 10 AS in_summary
FROM (SELECT DISTINCT * FROM load_log)
WHERE regexp_matches(line, '(?i)KABOOM|\b(ERROR|FATAL)\b')

-- Log lines, errors and failed exits per database and five minutes.
SELECT db_name, time_bucket(INTERVAL 5 MINUTE, logged_at) AS window_start, count(*) AS n_lines,
    count(*) FILTER (regexp_matches(line, '(?i)KABOOM|\b(ERROR|FATAL)\b')) AS n_error_lines,
    count(*) FILTER (exit_code <> 0) AS n_failed_exits
FROM (SELECT DISTINCT * FROM load_log)
GROUP BY ALL

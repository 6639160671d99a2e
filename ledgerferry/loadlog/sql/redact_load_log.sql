-- Log lines without passwords and script paths.
SELECT load_id, line_no,
    regexp_replace(regexp_replace(line, ':[^@]+@', ':***@', 'g'),
        '/[\w/.-]+\.php', '[fichier interne]', 'g') AS message,
    left(message, 100) AS preview, message IS DISTINCT FROM line AS redacted
FROM (SELECT DISTINCT * FROM load_log)

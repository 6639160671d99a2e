-- Backup files ranked by age per folder and family.
WITH files AS (
    SELECT file_path, regexp_extract(file_path, '(?s)^(.*)/', 1) AS folder,
        regexp_extract(file_path, '[^/]*$') AS name,
        max(logged_at) AS modified_at, max(file_bytes) AS size_bytes
    FROM load_log
    GROUP BY ALL
),
families AS (
    SELECT *, CASE WHEN contains(name, '_backup_') AND ends_with(name, '.sql.gz') THEN 'snapshot'
        WHEN starts_with(name, 'conf.php.bak.') THEN 'settings' END AS family
    FROM files
)
SELECT file_path, folder, family, modified_at, size_bytes,
    (row_number() OVER newest_first)::INTEGER AS age_rank, age_rank <= 5 AS is_kept,
    family = 'snapshot' AND (size_bytes IS NULL OR size_bytes < 10) AS undersized
FROM families
WHERE family IS NOT NULL
WINDOW newest_first AS (PARTITION BY folder, family ORDER BY modified_at DESC, file_path DESC)

-- Databases whose name marks them as a leftover copy of another.
WITH databases AS (
    SELECT db_name, count(DISTINCT table_name) AS n_tables FROM catalog_columns GROUP BY ALL
),
starts AS (
    SELECT db_name AS production_db, unnest(['mig', 'old']) AS marker FROM databases
)
SELECT production_db, db_name AS stale_db, marker,
    substr(db_name, length(production_db) + 6) AS suffix, n_tables
FROM starts JOIN databases ON starts_with(db_name, production_db || '_' || marker || '_')

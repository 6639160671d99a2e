-- Source records that no equal staging record followed in ten minutes.
WITH contents AS (
    SELECT *, to_json(vals)::VARCHAR AS content FROM dump_rows
),
arrivals AS (
    SELECT DISTINCT db_name, table_name, content, read_at FROM contents WHERE side = 'staging'
)
SELECT s.record_id, s.db_name, s.table_name, s.read_at
FROM (SELECT * FROM contents WHERE side = 'source') s
ANTI JOIN arrivals a
    ON a.db_name = s.db_name AND a.table_name = s.table_name AND a.content = s.content
    AND a.read_at BETWEEN s.read_at AND s.read_at + INTERVAL 10 MINUTE

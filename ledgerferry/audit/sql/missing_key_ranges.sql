-- Runs of neighbouring source keys that staging lacks.
WITH keyed AS (
    SELECT d.*, d.vals[k.key_position] AS row_key
    FROM dump_rows d
    LEFT JOIN (
        SELECT db_name, table_name, max(ordinal_position) AS key_position
        FROM catalog_columns
        WHERE extra = 'auto_increment' OR contains(column_default, 'nextval')
        GROUP BY ALL
    ) k USING (db_name, table_name)
),
numbers AS (
    SELECT DISTINCT db_name, table_name, side,
        CASE WHEN regexp_full_match(row_key, '-?[0-9]{1,18}') THEN row_key::BIGINT END AS number
    FROM keyed
),
wanted AS (
    SELECT *, row_number() OVER (PARTITION BY db_name, table_name ORDER BY number) AS place
    FROM numbers WHERE side = 'source' AND number IS NOT NULL
),
missing AS (
    SELECT *, place - row_number() OVER (PARTITION BY db_name, table_name ORDER BY number) AS run
    FROM wanted
    ANTI JOIN (SELECT * FROM numbers WHERE side = 'staging') USING (db_name, table_name, number)
)
SELECT db_name, table_name, min(number) AS first_key, max(number) AS last_key, count(*) AS n_keys
FROM missing
GROUP BY db_name, table_name, run

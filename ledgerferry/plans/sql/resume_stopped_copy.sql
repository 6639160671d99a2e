-- Records staged per table before and after a stopped copy is finished.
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
identities AS (
    SELECT db_name, table_name, row_key, if(row_key IS NULL, vals, NULL) AS content,
        count(*) FILTER (side = 'source') AS in_source,
        count(*) FILTER (side = 'staging') AS in_staging
    FROM keyed
    WHERE side IN ('source', 'staging')
    GROUP BY ALL
)
SELECT db_name, table_name, sum(in_staging)::BIGINT AS staged_before,
    sum(greatest(if(row_key IS NULL, in_source, least(in_source, 1)) - in_staging, 0))::BIGINT
        AS added_rows,
    staged_before + added_rows AS staged_after
FROM identities
GROUP BY db_name, table_name

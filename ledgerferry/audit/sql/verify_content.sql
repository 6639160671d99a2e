-- Rows that staging lacks or has too often, per table. Digests are left out.
WITH contents AS (
    SELECT db_name, table_name, vals, count(*) FILTER (side = 'source') AS in_source,
        count(*) FILTER (side = 'staging') AS in_staging
    FROM dump_rows
    WHERE side IN ('source', 'staging')
    GROUP BY ALL
)
SELECT db_name, table_name,
    sum(in_source)::BIGINT AS source_rows, sum(in_staging)::BIGINT AS staging_rows,
    sum(in_source - least(in_source, in_staging))::BIGINT AS missing_rows,
    sum(in_staging - least(in_source, in_staging))::BIGINT AS extra_rows,
    missing_rows + extra_rows = 0 AS identical
FROM contents
GROUP BY db_name, table_name

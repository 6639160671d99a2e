-- What readers see once the verified staging copies are live.
WITH listed AS (
    SELECT DISTINCT db_name, table_name FROM catalog_columns WHERE starts_with(table_name, 'llx_')
),
counts AS (
    SELECT db_name, table_name, count(*) FILTER (side = 'source') AS source_rows,
        count(*) FILTER (side = 'staging') AS staging_rows
    FROM listed LEFT JOIN dump_rows USING (db_name, table_name)
    GROUP BY ALL
),
passed AS (
    SELECT db_name FROM dump_rows WHERE side = 'staging'
    EXCEPT SELECT db_name FROM counts WHERE source_rows <> staging_rows
)
SELECT db_name, table_name, side AS live_version, count(*) AS live_rows,
    min(record_id) AS first_record_id, max(record_id) AS last_record_id
FROM dump_rows
WHERE side = if(db_name IN (SELECT db_name FROM passed), 'staging', 'source')
GROUP BY ALL

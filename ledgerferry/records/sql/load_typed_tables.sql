-- Per catalog column, the counts and extremes of the converted records that fit their table.
WITH described AS (
    SELECT *, lower(data_type) AS t,
        CASE WHEN t IN ('int', 'integer', 'bigint', 'smallint', 'tinyint', 'boolean') THEN 'integer'
            WHEN t IN ('numeric', 'decimal') THEN 'decimal'
            WHEN t IN ('double', 'float', 'real', 'double precision') THEN 'double'
            WHEN t = 'date' THEN 'day'
            WHEN t = 'datetime' OR starts_with(t, 'timestamp') THEN 'moment' END AS kind,
        count(*) OVER (PARTITION BY db_name, table_name) AS width
    FROM catalog_columns
),
cells AS (
    SELECT c.*, record_id, vals[ordinal_position] AS cell,
        len(vals) = width AND ordinal_position BETWEEN 1 AND width AND coalesce(CASE
            WHEN cell IS NULL THEN is_nullable <> 'NO'
            WHEN kind IS NULL THEN true
            WHEN kind = 'integer' THEN regexp_full_match(cell, '-?[0-9]+')
                AND try_cast(cell AS BIGINT) IS NOT NULL
            WHEN kind = 'decimal' THEN regexp_full_match(cell, '-?[0-9]{1,20}(\.[0-9]{1,18})?')
            WHEN kind = 'double' THEN regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                AND isfinite(try_cast(cell AS DOUBLE))
            WHEN cell[1:4] = '0000' OR try_cast(cell[1:10] AS DATE) IS NULL THEN false
            WHEN kind = 'day' THEN regexp_full_match(cell, '\d{4}-\d\d-\d\d')
            ELSE regexp_full_match(cell, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
        END, false) AS fits
    FROM described c JOIN converted_rows USING (db_name, table_name)
),
judged AS (SELECT *, bool_and(fits) OVER (PARTITION BY record_id) AS loaded FROM cells),
typed AS (
    SELECT *,
        CASE WHEN loaded AND kind IN ('integer', 'decimal', 'double') THEN cell::DOUBLE END AS number,
        CASE WHEN loaded AND kind IN ('day', 'moment') THEN cell::TIMESTAMP END AS moment
    FROM judged
)
SELECT db_name, table_name, ordinal_position,
    count(*) FILTER (loaded) AS loaded_rows, count(*) FILTER (NOT loaded) AS quarantined_rows,
    count(*) FILTER (loaded AND cell IS NULL) AS null_cells,
    min(number) AS min_number, max(number) AS max_number,
    min(moment) AS min_time, max(moment) AS max_time
FROM catalog_columns LEFT JOIN typed USING (db_name, table_name, ordinal_position)
GROUP BY db_name, table_name, ordinal_position

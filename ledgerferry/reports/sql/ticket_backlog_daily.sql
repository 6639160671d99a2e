-- Tickets opened, closed and left open per entity and day.
WITH current_tickets AS (
    SELECT * FROM llx_ticket
    QUALIFY row_number() OVER (PARTITION BY rowid ORDER BY read_at DESC) = 1
),
spans AS (
    SELECT entity, datec::DATE AS opened,
        if(date_close < datec, datec, date_close)::DATE AS closed
    FROM current_tickets
    WHERE year(datec) BETWEEN 2020 AND 2030
),
calendar AS (
    SELECT entity,
        unnest(range(DATE '2020-01-01', DATE '2031-01-01', INTERVAL 1 DAY))::DATE AS date_id
    FROM (SELECT DISTINCT entity FROM spans)
)
SELECT entity, date_id,
    count(*) FILTER (opened = date_id) AS n_opened,
    count(*) FILTER (closed = date_id) AS n_closed,
    count(*) FILTER (opened <= date_id AND (closed IS NULL OR closed > date_id)) AS backlog
FROM calendar JOIN spans USING (entity)
GROUP BY ALL

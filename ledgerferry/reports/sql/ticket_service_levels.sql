-- Ticket volume and resolution days per month and priority.
WITH current_tickets AS (
    SELECT * FROM llx_ticket
    QUALIFY row_number() OVER (PARTITION BY rowid ORDER BY read_at DESC) = 1
),
priorities(severity_code, label) AS (
    VALUES ('LOW', 'Basse'), ('NORMAL', 'Normale'), ('HIGH', 'Haute'), ('BLOCKING', 'Bloquante')
),
timed AS (
    SELECT *, CASE WHEN fk_statut IN (8, 9) AND date_close >= datec
        THEN date_sub('day', datec, date_close) END AS days
    FROM current_tickets LEFT JOIN priorities USING (severity_code)
    WHERE year(datec) BETWEEN 2020 AND 2030
)
SELECT strftime(datec, '%Y-%m') AS mois_creation,
    coalesce(label, severity_code, 'Non définie') AS priorite, count(*) AS n_tickets,
    count(*) FILTER (fk_statut IN (8, 9)) AS n_resolved,
    count(*) FILTER (fk_statut NOT IN (8, 9)) AS n_open,
    count(days) AS n_timed, avg(days) AS mean_days, median(days) AS median_days
FROM timed
GROUP BY ALL

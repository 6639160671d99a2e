-- Unpaid sales invoices by days overdue on 2025-12-31.
WITH unpaid AS (
    SELECT entity, fk_soc AS client_id,
        CASE WHEN date_lim_reglement > TIMESTAMP '1900-01-01'
            THEN DATE '2025-12-31' - date_lim_reglement::DATE END AS overdue,
        (SELECT sum(total_ttc) FROM (SELECT DISTINCT * FROM llx_facturedet) l
            WHERE l.fk_facture = i.rowid) AS amount
    FROM llx_facture i
    WHERE kind = 'sale' AND fk_statut = 1 AND paye IS DISTINCT FROM 1
)
SELECT entity, client_id,
    CASE WHEN overdue > 90 THEN 'over_90' WHEN overdue > 60 THEN '61_90'
        WHEN overdue > 30 THEN '31_60' WHEN overdue > 0 THEN '1_30'
        WHEN overdue <= 0 THEN 'not_due' ELSE 'no_due_date' END AS bucket,
    count(*) AS n_invoices, coalesce(sum(amount), 0) AS amount_due,
    max(overdue)::INTEGER AS max_days_overdue
FROM unpaid
GROUP BY ALL

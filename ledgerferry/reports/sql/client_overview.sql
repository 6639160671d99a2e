-- One row per client across sales, quotes and support.
WITH current_tickets AS (
    SELECT * FROM llx_ticket
    QUALIFY row_number() OVER (PARTITION BY rowid ORDER BY read_at DESC) = 1
),
sold AS (
    SELECT i.fk_soc, count(DISTINCT i.rowid) AS n_invoices,
        max(i.datef::DATE) FILTER (i.datef > TIMESTAMP '1900-01-01') AS last_invoice_date,
        sum(l.total_ht) AS revenue,
        sum(coalesce(l.total_ht, 0) - coalesce(l.buy_price_ht::DECIMAL(26, 4) * l.qty, 0)) AS margin
    FROM llx_facture i
    LEFT JOIN (SELECT DISTINCT * FROM llx_facturedet) l ON l.fk_facture = i.rowid
    WHERE i.kind = 'sale' AND i.fk_statut IN (1, 2)
    GROUP BY ALL
),
quoted AS (
    SELECT fk_soc, count(*) AS n_quotes, sum(total_ht) FILTER (fk_statut = 1) AS open_amount
    FROM llx_propal GROUP BY ALL
),
supported AS (
    SELECT fk_soc, count(*) AS n_tickets, count(*) FILTER (fk_statut NOT IN (8, 9)) AS n_open
    FROM current_tickets GROUP BY ALL
)
SELECT s.rowid AS client_id, s.nom AS nom_client, coalesce(n_invoices, 0) AS n_invoices,
    last_invoice_date, coalesce(revenue, 0) AS revenue, coalesce(margin, 0) AS margin,
    coalesce(n_quotes, 0) AS n_quotes, coalesce(open_amount, 0) AS open_quote_amount,
    coalesce(n_tickets, 0) AS n_tickets, coalesce(n_open, 0) AS open_tickets
FROM llx_societe s
LEFT JOIN sold ON sold.fk_soc = s.rowid
LEFT JOIN quoted ON quoted.fk_soc = s.rowid
LEFT JOIN supported ON supported.fk_soc = s.rowid
WHERE s.client BETWEEN 1 AND 3

-- Sales lines, revenue and margin per entity and invoice day.
WITH sales AS (
    SELECT l.*, i.entity, i.fk_soc, i.datef,
        coalesce(l.total_ht, 0) - coalesce(l.buy_price_ht::DECIMAL(26, 4) * l.qty, 0) AS margin
    FROM (SELECT DISTINCT * FROM llx_facturedet) l
    JOIN llx_facture i ON i.rowid = l.fk_facture
    WHERE i.kind = 'sale' AND i.fk_statut IN (1, 2) AND year(i.datef) BETWEEN 2020 AND 2030
)
SELECT entity, datef::DATE AS date_facture, count(*) AS n_lines,
    sum(coalesce(total_ht, 0)) AS revenue, sum(margin) AS margin
FROM sales
GROUP BY ALL

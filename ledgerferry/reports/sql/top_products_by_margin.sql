-- The ten products with the greatest margin per entity and year.
WITH sales AS (
    SELECT l.*, i.entity, i.fk_soc, i.datef,
        coalesce(l.total_ht, 0) - coalesce(l.buy_price_ht::DECIMAL(26, 4) * l.qty, 0) AS margin
    FROM (SELECT DISTINCT * FROM llx_facturedet) l
    JOIN llx_facture i ON i.rowid = l.fk_facture
    WHERE i.kind = 'sale' AND i.fk_statut IN (1, 2) AND year(i.datef) BETWEEN 2020 AND 2030
),
totals AS (
    SELECT entity, year(datef)::INTEGER AS annee, p.rowid AS produit_id, p.ref AS reference,
        sum(coalesce(qty, 0)) AS quantity,
        sum(coalesce(total_ht, 0)) AS revenue, sum(margin) AS margin
    FROM sales JOIN llx_product p ON p.rowid = fk_product
    GROUP BY ALL
)
SELECT entity, annee, (row_number() OVER best_first)::INTEGER AS margin_rank, produit_id,
    reference, quantity, revenue, margin, margin / nullif(revenue, 0) AS margin_rate
FROM totals
WINDOW best_first AS (PARTITION BY entity, annee ORDER BY margin DESC, produit_id)
QUALIFY margin_rank <= 10

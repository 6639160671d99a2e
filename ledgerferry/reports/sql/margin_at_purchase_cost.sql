-- Sales lines costed at the latest purchase price of their product.
WITH sales AS (
    SELECT l.*, i.entity, i.fk_soc, i.datef,
        coalesce(l.total_ht, 0) - coalesce(l.buy_price_ht::DECIMAL(26, 4) * l.qty, 0) AS margin
    FROM (SELECT DISTINCT * FROM llx_facturedet) l
    JOIN llx_facture i ON i.rowid = l.fk_facture
    WHERE i.kind = 'sale' AND i.fk_statut IN (1, 2) AND year(i.datef) BETWEEN 2020 AND 2030
),
purchases AS (
    SELECT l.*, i.entity, i.fk_soc, i.datef, i.paye
    FROM llx_facture_fourn_det l
    JOIN llx_facture i ON i.rowid = l.fk_facture_fourn
    WHERE i.kind = 'purchase' AND i.fk_statut IN (1, 2) AND year(i.datef) BETWEEN 2020 AND 2030
),
prices AS (
    SELECT * FROM purchases
    WHERE qty > 0 AND pu_ht IS NOT NULL AND fk_product IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY fk_product, datef ORDER BY rowid DESC) = 1
)
SELECT s.rowid AS ligne_id, s.fk_product AS produit_id, p.rowid AS purchase_line_id,
    coalesce(p.pu_ht, s.buy_price_ht, 0) AS unit_cost, s.margin AS booked_margin,
    coalesce(s.total_ht, 0) - coalesce(unit_cost::DECIMAL(26, 4) * s.qty, 0) AS recosted_margin
FROM sales s
ASOF LEFT JOIN prices p ON s.fk_product = p.fk_product AND s.datef >= p.datef

-- Goods at or under their alert level, with the sales of the last 90 days.
WITH sales AS (
    SELECT l.*, i.entity, i.fk_soc, i.datef,
        coalesce(l.total_ht, 0) - coalesce(l.buy_price_ht::DECIMAL(26, 4) * l.qty, 0) AS margin
    FROM (SELECT DISTINCT * FROM llx_facturedet) l
    JOIN llx_facture i ON i.rowid = l.fk_facture
    WHERE i.kind = 'sale' AND i.fk_statut IN (1, 2) AND year(i.datef) BETWEEN 2020 AND 2030
),
stocked AS (
    SELECT fk_product, sum(reel) AS quantity FROM llx_product_stock
    WHERE fk_entrepot IN (SELECT rowid FROM llx_lookup WHERE kind = 'warehouse' AND statut = 1)
    GROUP BY ALL
),
sold AS (
    SELECT fk_product, sum(qty) AS quantity FROM sales
    WHERE datef::DATE BETWEEN DATE '2025-10-03' AND DATE '2025-12-31'
    GROUP BY ALL
)
SELECT p.rowid AS produit_id, p.ref AS reference,
    coalesce(stocked.quantity, 0) AS on_hand, coalesce(sold.quantity, 0) AS sold_90d,
    greatest(coalesce(desiredstock, 0) - on_hand, 0) AS order_quantity,
    CASE WHEN sold_90d > 0 THEN 90 * greatest(on_hand, 0) / sold_90d END AS days_of_cover
FROM llx_product p
LEFT JOIN stocked ON stocked.fk_product = p.rowid
LEFT JOIN sold ON sold.fk_product = p.rowid
WHERE fk_product_type = 0 AND tobuy = 1 AND (on_hand <= 0 OR on_hand <= seuil_stock_alerte)

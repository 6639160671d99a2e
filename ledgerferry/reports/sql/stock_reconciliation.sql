-- Products whose stock total is not the sum of their entries.
SELECT p.rowid AS produit_id, coalesce(p.stock, 0)::DECIMAL(38, 3) AS recorded_stock,
    coalesce(sum(reel), 0) AS warehouse_stock,
    coalesce(sum(reel) FILTER (w.statut = 1), 0) AS active_stock,
    recorded_stock - warehouse_stock AS difference
FROM llx_product p
LEFT JOIN llx_product_stock s ON s.fk_product = p.rowid
LEFT JOIN llx_lookup w ON w.kind = 'warehouse' AND w.rowid = s.fk_entrepot
GROUP BY p.rowid, p.stock
HAVING difference <> 0

-- Stock value and alert counts per active warehouse.
SELECT w.rowid AS entrepot_id, w.ref AS nom_entrepot, count(DISTINCT p.rowid) AS n_products,
    count(*) FILTER (reel <= 0) AS n_out_of_stock,
    count(*) FILTER (reel > 0 AND reel <= seuil_stock_alerte) AS n_alert,
    count(p.rowid) FILTER (reel IS NULL) AS n_unknown,
    coalesce(sum(reel * price::DECIMAL(26, 4)), 0) AS sale_value,
    coalesce(sum(reel * if(pmp <> 0, pmp, cost_price)), 0) AS cost_value
FROM llx_lookup w
LEFT JOIN (llx_product_stock s JOIN llx_product p ON s.fk_product = p.rowid)
    ON s.fk_entrepot = w.rowid
WHERE w.kind = 'warehouse' AND w.statut = 1
GROUP BY ALL

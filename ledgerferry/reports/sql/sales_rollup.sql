-- Sales by year, client country and product type, with subtotals.
WITH sales AS (
    SELECT l.*, i.entity, i.fk_soc, i.datef,
        coalesce(l.total_ht, 0) - coalesce(l.buy_price_ht::DECIMAL(26, 4) * l.qty, 0) AS margin
    FROM (SELECT DISTINCT * FROM llx_facturedet) l
    JOIN llx_facture i ON i.rowid = l.fk_facture
    WHERE i.kind = 'sale' AND i.fk_statut IN (1, 2) AND year(i.datef) BETWEEN 2020 AND 2030
),
labelled AS (
    SELECT s.*, year(s.datef)::INTEGER AS annee, coalesce(k.code, 'Inconnu') AS code_pays,
        CASE WHEN p.rowid IS NULL THEN 'Inconnu'
            WHEN p.fk_product_type = 0 THEN 'Produit'
            WHEN p.fk_product_type = 1 THEN 'Service'
            ELSE 'Autre' END AS type_produit
    FROM sales s
    LEFT JOIN llx_societe c ON c.rowid = s.fk_soc AND c.client BETWEEN 1 AND 3
    LEFT JOIN llx_lookup k ON k.rowid = c.fk_pays AND k.kind = 'country'
    LEFT JOIN llx_product p ON p.rowid = s.fk_product
)
SELECT bit_count(grouping(annee, code_pays, type_produit))::INTEGER AS level,
    annee, code_pays, type_produit, count(*) AS n_lines, count(DISTINCT fk_soc) AS n_clients,
    sum(coalesce(total_ht, 0)) AS revenue, sum(margin) AS margin
FROM labelled
GROUP BY ROLLUP (annee, code_pays, type_produit)
HAVING count(*) > 0

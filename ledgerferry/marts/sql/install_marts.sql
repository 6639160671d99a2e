-- The rows that each published mart and the smoke read must show.
WITH counted(mart, n_rows) AS (
    SELECT 'dim_client', count(*) FROM llx_societe WHERE client BETWEEN 1 AND 3
    UNION ALL SELECT 'dim_fournisseur', count(*) FROM llx_societe WHERE fournisseur = 1
    UNION ALL SELECT 'dim_produit', count(*) FROM llx_product
    UNION ALL SELECT 'dim_date', DATE '2031-01-01' - DATE '2020-01-01'
    UNION ALL SELECT 'fact_ventes', count(DISTINCT rowid) FROM llx_facturedet
        WHERE fk_facture IN (SELECT rowid FROM llx_facture WHERE kind = 'sale')
    UNION ALL SELECT 'fact_achats', count(*) FROM llx_facture_fourn_det
        WHERE fk_facture_fourn IN (SELECT rowid FROM llx_facture WHERE kind = 'purchase')
    UNION ALL SELECT 'quotes', count(*) FROM llx_propal
    UNION ALL SELECT 'stock', count(*) FROM llx_product_stock
        WHERE fk_product IN (SELECT rowid FROM llx_product)
        AND fk_entrepot IN (SELECT rowid FROM llx_lookup WHERE kind = 'warehouse' AND statut = 1)
    UNION ALL SELECT 'tickets', count(DISTINCT rowid) FROM llx_ticket
    UNION ALL SELECT 'users', count(*) FROM llx_lookup WHERE kind = 'user'
)
SELECT mart, true AS ok, NULL::VARCHAR AS error, n_rows FROM counted

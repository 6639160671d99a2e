-- Null and orphaned values of each reference that the marts follow.
WITH current_tickets AS (
    SELECT * FROM llx_ticket
    QUALIFY row_number() OVER (PARTITION BY rowid ORDER BY read_at DESC) = 1
),
sales_lines AS (SELECT DISTINCT * FROM llx_facturedet),
refs(child_table, child_column, parent, rowid) AS (
    SELECT 'llx_facture', 'fk_soc', 'third party', fk_soc FROM llx_facture
    UNION ALL SELECT 'llx_facture', 'fk_user_author', 'user', fk_user_author FROM llx_facture
    UNION ALL SELECT 'llx_facture_fourn_det', 'fk_facture_fourn', 'purchase', fk_facture_fourn
        FROM llx_facture_fourn_det
    UNION ALL SELECT 'llx_facture_fourn_det', 'fk_product', 'product', fk_product
        FROM llx_facture_fourn_det
    UNION ALL SELECT 'llx_facturedet', 'fk_facture', 'sale', fk_facture FROM sales_lines
    UNION ALL SELECT 'llx_facturedet', 'fk_product', 'product', fk_product FROM sales_lines
    UNION ALL SELECT 'llx_product_stock', 'fk_entrepot', 'warehouse', fk_entrepot
        FROM llx_product_stock
    UNION ALL SELECT 'llx_product_stock', 'fk_product', 'product', fk_product FROM llx_product_stock
    UNION ALL SELECT 'llx_propal', 'fk_soc', 'third party', fk_soc FROM llx_propal
    UNION ALL SELECT 'llx_propal', 'fk_user_author', 'user', fk_user_author FROM llx_propal
    UNION ALL SELECT 'llx_societe', 'fk_pays', 'country', fk_pays FROM llx_societe
    UNION ALL SELECT 'llx_ticket', 'fk_soc', 'third party', fk_soc FROM current_tickets
    UNION ALL SELECT 'llx_ticket', 'fk_user_assign', 'user', fk_user_assign FROM current_tickets
),
parents(parent, rowid) AS (
    SELECT 'third party', rowid FROM llx_societe
    UNION ALL SELECT 'product', rowid FROM llx_product
    UNION ALL SELECT kind, rowid FROM llx_facture WHERE kind IN ('sale', 'purchase')
    UNION ALL SELECT kind, rowid FROM llx_lookup WHERE kind IN ('country', 'user', 'warehouse')
)
SELECT child_table, child_column, count(*) AS n_rows, count(*) - count(r.rowid) AS null_refs,
    count(r.rowid) FILTER (p.rowid IS NULL) AS orphan_rows,
    count(DISTINCT r.rowid) FILTER (p.rowid IS NULL) AS orphan_values
FROM refs r LEFT JOIN parents p ON p.parent = r.parent AND p.rowid = r.rowid
GROUP BY ALL

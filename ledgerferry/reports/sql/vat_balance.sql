-- VAT collected and paid per entity, quarter and rate.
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
both_sides AS (
    SELECT entity, datef, tva_tx, total_ht AS sold, total_tva AS collected FROM sales
    UNION ALL BY NAME
    SELECT entity, datef, tva_tx, total_ht AS bought,
        coalesce(total_ttc, 0)::DECIMAL(19, 4) - coalesce(total_ht, 0) AS paid
    FROM purchases
)
SELECT entity, format('{}-T{}', year(datef), quarter(datef)) AS annee_trimestre,
    tva_tx AS taux_tva,
    coalesce(sum(sold), 0) AS sales_ht, coalesce(sum(bought), 0) AS purchases_ht,
    coalesce(sum(collected), 0) AS vat_collected, coalesce(sum(paid), 0) AS vat_paid,
    vat_collected - vat_paid AS vat_due
FROM both_sides
GROUP BY entity, annee_trimestre, taux_tva

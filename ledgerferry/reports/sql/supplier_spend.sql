-- Spend per year and supplier, with its share of the year.
WITH purchases AS (
    SELECT l.*, i.entity, i.fk_soc, i.datef, i.paye
    FROM llx_facture_fourn_det l
    JOIN llx_facture i ON i.rowid = l.fk_facture_fourn
    WHERE i.kind = 'purchase' AND i.fk_statut IN (1, 2) AND year(i.datef) BETWEEN 2020 AND 2030
),
totals AS (
    SELECT year(datef)::INTEGER AS annee, fk_soc AS fournisseur_id, s.nom AS nom_fournisseur,
        count(DISTINCT fk_facture_fourn) AS n_invoices, count(DISTINCT fk_product) AS n_products,
        coalesce(sum(total_ht), 0) AS spend,
        coalesce(sum(total_ttc) FILTER (paye IS DISTINCT FROM 1), 0) AS unpaid_ttc
    FROM purchases
    LEFT JOIN llx_societe s ON s.rowid = fk_soc AND s.fournisseur = 1
    WHERE fk_soc IS NOT NULL
    GROUP BY ALL
)
SELECT *, spend / nullif(sum(spend) OVER (PARTITION BY annee), 0) AS spend_share FROM totals

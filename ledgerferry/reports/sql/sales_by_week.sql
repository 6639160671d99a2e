-- Weekly sales under Sunday-first weeks (MySQL) and ISO weeks (PostgreSQL).
WITH sales AS (
    SELECT l.*, i.entity, i.fk_soc, i.datef,
        coalesce(l.total_ht, 0) - coalesce(l.buy_price_ht::DECIMAL(26, 4) * l.qty, 0) AS margin
    FROM (SELECT DISTINCT * FROM llx_facturedet) l
    JOIN llx_facture i ON i.rowid = l.fk_facture
    WHERE i.kind = 'sale' AND i.fk_statut IN (1, 2) AND year(i.datef) BETWEEN 2020 AND 2030
),
numbered AS (
    SELECT *, 'mysql' AS dialect, year(datef)::INTEGER AS annee,
        strftime(datef, '%U')::INTEGER AS semaine_annee
    FROM sales
    UNION ALL SELECT *, 'pgsql', isoyear(datef)::INTEGER, weekofyear(datef)::INTEGER FROM sales
)
SELECT dialect, entity, annee, semaine_annee, count(*) AS n_lines,
    sum(coalesce(total_ht, 0)) AS revenue, sum(margin) AS margin,
    coalesce(sum(total_ht) FILTER (isodow(datef) > 5), 0) AS weekend_revenue
FROM numbered
GROUP BY ALL

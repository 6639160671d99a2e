-- Monthly sales per entity, with year to date and the prior year.
WITH sales AS (
    SELECT l.*, i.entity, i.fk_soc, i.datef,
        coalesce(l.total_ht, 0) - coalesce(l.buy_price_ht::DECIMAL(26, 4) * l.qty, 0) AS margin
    FROM (SELECT DISTINCT * FROM llx_facturedet) l
    JOIN llx_facture i ON i.rowid = l.fk_facture
    WHERE i.kind = 'sale' AND i.fk_statut IN (1, 2) AND year(i.datef) BETWEEN 2020 AND 2030
),
monthly AS (
    SELECT entity, date_trunc('month', datef)::DATE AS month,
        count(DISTINCT fk_facture) AS n_invoices,
        sum(coalesce(total_ht, 0)) AS revenue, sum(margin) AS margin
    FROM sales
    GROUP BY ALL
),
calendar AS (
    SELECT entity, unnest(range(DATE '2020-01-01', DATE '2031-01-01', INTERVAL 1 MONTH)) AS month
    FROM (SELECT DISTINCT entity FROM sales)
),
filled AS (
    SELECT entity, month, coalesce(n_invoices, 0) AS n_invoices,
        coalesce(revenue, 0) AS revenue, coalesce(margin, 0) AS margin
    FROM calendar LEFT JOIN monthly USING (entity, month)
)
SELECT m.entity, strftime(m.month, '%Y-%m') AS annee_mois, m.n_invoices, m.revenue, m.margin,
    sum(m.revenue) OVER (PARTITION BY m.entity, year(m.month) ORDER BY m.month) AS revenue_ytd,
    p.revenue AS revenue_prior_year,
    CASE WHEN p.revenue > 0 THEN (m.revenue - p.revenue) / p.revenue END AS growth
FROM filled m
LEFT JOIN filled p ON p.entity = m.entity AND p.month = m.month - INTERVAL 1 YEAR

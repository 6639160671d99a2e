-- Clients ranked by revenue and classed by cumulative share.
WITH sales AS (
    SELECT l.*, i.entity, i.fk_soc, i.datef,
        coalesce(l.total_ht, 0) - coalesce(l.buy_price_ht::DECIMAL(26, 4) * l.qty, 0) AS margin
    FROM (SELECT DISTINCT * FROM llx_facturedet) l
    JOIN llx_facture i ON i.rowid = l.fk_facture
    WHERE i.kind = 'sale' AND i.fk_statut IN (1, 2) AND year(i.datef) BETWEEN 2020 AND 2030
),
revenues AS (
    SELECT fk_soc AS client_id, sum(total_ht) AS revenue
    FROM sales WHERE fk_soc IS NOT NULL
    GROUP BY ALL HAVING revenue > 0
),
ranked AS (
    SELECT *, row_number() OVER best_first AS revenue_rank,
        sum(revenue) OVER best_first AS cumulative, sum(revenue) OVER () AS overall
    FROM revenues
    WINDOW best_first AS (ORDER BY revenue DESC, client_id)
)
SELECT client_id, s.nom AS nom_client, revenue, revenue_rank,
    cumulative / overall AS cumulative_share,
    CASE WHEN (cumulative - revenue) * 5 < overall * 4 THEN 'A'
        WHEN (cumulative - revenue) * 20 < overall * 19 THEN 'B'
        ELSE 'C' END AS abc_class
FROM ranked LEFT JOIN llx_societe s ON s.rowid = client_id

-- Quote outcomes and win rate per year and author.
SELECT year(q.datep)::INTEGER AS annee, q.fk_user_author AS author_id,
    any_value(u.lastname) AS nom_commercial, count(*) AS n_quotes,
    count(*) FILTER (fk_statut IN (2, 4)) AS n_won,
    count(*) FILTER (fk_statut = 3) AS n_lost,
    count(*) FILTER (fk_statut = 1) AS n_open,
    coalesce(sum(total_ht) FILTER (fk_statut IN (2, 4)), 0) AS won_amount,
    coalesce(sum(total_ht) FILTER (fk_statut = 1), 0) AS open_amount,
    n_won / nullif(n_won + n_lost, 0) AS win_rate
FROM llx_propal q
LEFT JOIN llx_lookup u ON u.kind = 'user' AND u.rowid = q.fk_user_author
WHERE year(q.datep) BETWEEN 2020 AND 2030
GROUP BY annee, author_id

-- The state of each ticket in its newest extract.
WITH current_tickets AS (
    SELECT * FROM llx_ticket
    QUALIFY row_number() OVER (PARTITION BY rowid ORDER BY read_at DESC) = 1
)
SELECT t.rowid AS ticket_id, read_at, fk_statut, date_close, fk_user_assign AS id_assignee,
    lastname AS nom_assignee,
    (fk_statut IN (8, 9) IS TRUE)::INTEGER AS est_resolu,
    (fk_statut IN (8, 9) IS FALSE)::INTEGER AS est_ouvert
FROM current_tickets t
LEFT JOIN llx_lookup u ON u.kind = 'user' AND u.rowid = fk_user_assign

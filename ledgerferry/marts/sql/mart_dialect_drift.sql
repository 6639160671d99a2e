-- Values that the two dialects of the marts report differently.
WITH current_tickets AS (
    SELECT * FROM llx_ticket
    QUALIFY row_number() OVER (PARTITION BY rowid ORDER BY read_at DESC) = 1
),
moments(table_name, item, moment) AS (
    SELECT 'llx_societe', 'datec', datec FROM llx_societe
    UNION ALL SELECT 'llx_product', 'datec', datec FROM llx_product
    UNION ALL SELECT 'llx_facture', 'datef', datef FROM llx_facture
    UNION ALL SELECT 'llx_facture', 'date_valid', date_valid FROM llx_facture
    UNION ALL SELECT 'llx_facture', 'date_lim_reglement', date_lim_reglement FROM llx_facture
    UNION ALL SELECT 'llx_propal', 'datep', datep FROM llx_propal
    UNION ALL SELECT 'llx_propal', 'fin_validite', fin_validite FROM llx_propal
    UNION ALL SELECT 'llx_ticket', 'datec', datec FROM current_tickets
    UNION ALL SELECT 'llx_ticket', 'date_close', date_close FROM current_tickets
),
compared(table_name, item, differs) AS (
    SELECT table_name, item, moment <= TIMESTAMP '1900-01-01' FROM moments
    UNION ALL
    SELECT 'llx_ticket', 'severity_code',
        lower(rtrim(strip_accents(severity_code), ' ')) IN ('low', 'normal', 'high', 'blocking')
        AND severity_code NOT IN ('LOW', 'NORMAL', 'HIGH', 'BLOCKING')
    FROM current_tickets
    UNION ALL
    SELECT 'llx_ticket', 'resolution_days',
        date_close::DATE - datec::DATE <> date_sub('day', datec, date_close)
    FROM current_tickets
)
SELECT table_name, item, count(*) AS n_rows, count(*) FILTER (differs) AS n_differing
FROM compared
GROUP BY ALL

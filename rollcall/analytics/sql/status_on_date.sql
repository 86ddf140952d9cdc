SELECT lookup_id,
    CASE WHEN r.niu = '' OR asked IS NULL THEN 'invalid' WHEN period IS NULL THEN 'not_seen'
        WHEN period = asked THEN 'listed'
         WHEN asked NOT IN (SELECT period FROM listed_months) THEN 'unknown' ELSE 'inactive' END AS status,
    period_key AS as_of_period, raison_sociale, regime
FROM (SELECT *, year(on_date) * 12 + month(on_date) - 1 AS asked FROM requests) r
LEFT JOIN monthly_rows m ON m.niu = r.niu AND period <= asked
QUALIFY row_number() OVER (PARTITION BY lookup_id ORDER BY period DESC) = 1

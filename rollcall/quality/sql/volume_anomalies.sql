WITH counts AS (SELECT period, count(*) AS taxpayers FROM monthly_rows GROUP BY period)
SELECT (period // 12)::SMALLINT AS year, (period % 12 + 1)::SMALLINT AS month, coalesce(listed, 0) AS taxpayers,
    baseline,
    CASE WHEN listed IS NULL THEN 'missing' WHEN listed < baseline / 2 THEN 'low'
         WHEN listed > baseline * 2 THEN 'high' ELSE 'ok' END AS verdict
FROM (
    SELECT period, (SELECT taxpayers FROM counts c WHERE c.period = m.period) AS listed,
        (SELECT median(taxpayers)
            FROM (FROM counts c WHERE c.period < m.period ORDER BY c.period DESC LIMIT 6)) AS baseline
    FROM (SELECT unnest(generate_series(min(period), max(period))) AS period FROM counts) m
)

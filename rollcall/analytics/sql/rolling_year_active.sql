WITH windows AS (
    SELECT m.year, m.month, p.niu_id, count(*) AS months, min(m.period - p.period) AS since,
        (SELECT count(*) FROM loaded_months l WHERE l.period BETWEEN m.period - 11 AND m.period) AS loaded
    FROM loaded_months m JOIN present p ON p.period BETWEEN m.period - 11 AND m.period
    GROUP BY m.year, m.month, m.period, p.niu_id
)
SELECT year, month, count(*) FILTER (since < 3) AS active_3, count(*) AS active_12, max(loaded)::INT AS loaded_months,
    count(*) FILTER (months = loaded) AS always_present
FROM windows GROUP BY year, month

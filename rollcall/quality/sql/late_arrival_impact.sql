WITH reported AS (
    SELECT period FROM valid QUALIFY row_number() OVER (PARTITION BY niu ORDER BY landed_at, period) = 1
)
SELECT year, month,
    (SELECT count(*) FROM reported r WHERE r.period = m.period) AS new_as_reported,
    (SELECT count(*) FROM first_rows f WHERE f.period = m.period) AS new_restated,
    (SELECT count(*) FROM valid v WHERE v.period = m.period
        AND v.landed_at > (SELECT min(landed_at) FROM valid l WHERE l.period > m.period)) AS late_rows
FROM listed_months m

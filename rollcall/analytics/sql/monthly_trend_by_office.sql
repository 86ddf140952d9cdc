SELECT *, taxpayers - lag(taxpayers) OVER (PARTITION BY centre_de_rattachement ORDER BY year, month) AS change
FROM (
    SELECT centre_de_rattachement, m.year, m.month, count(p.niu_id) AS taxpayers
    FROM stored_taxpayers t CROSS JOIN loaded_months m LEFT JOIN present p ON p.niu_id = t.niu_id AND p.slot = m.slot
    GROUP BY ALL
)

WITH offices AS (
    SELECT m.year, m.month, m.centre_de_rattachement AS listed, l.centre_de_rattachement AS today
    FROM monthly_rows m JOIN last_rows l USING (niu)
)
SELECT year, month, office AS centre_de_rattachement, sum(listed)::BIGINT AS as_listed,
    sum(today)::BIGINT AS as_current,
    sum(moved)::BIGINT AS moved_out
FROM (
    SELECT year, month, listed, 1, 0, (listed != today)::INT FROM offices
    UNION ALL SELECT year, month, today, 0, 1, 0 FROM offices
) AS counts(year, month, office, listed, today, moved) GROUP BY ALL

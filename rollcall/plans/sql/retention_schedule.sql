SELECT year,
    (SELECT count(*) FROM stored_presence WHERE period_year = year) AS presence_rows,
    (SELECT count(*) FROM stored_taxpayers WHERE last_seen_year = year) AS taxpayers,
    (SELECT count(*) FROM stored_taxpayers WHERE last_seen_year = year AND is_active) AS active,
    make_date(year + 6, 1, 1) AS expires_on, expires_on <= '2023-04-15' AS is_expired
FROM (SELECT period_year AS year FROM stored_presence UNION SELECT last_seen_year FROM stored_taxpayers)

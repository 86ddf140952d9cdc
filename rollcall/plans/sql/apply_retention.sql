SELECT niu_id, niu,
    count(*) FILTER (period_year >= 2018) AS rows_kept, count(*) FILTER (period_year < 2018) AS rows_dropped
FROM stored_taxpayers LEFT JOIN stored_presence USING (niu_id)
WHERE last_seen_year >= 2018 GROUP BY ALL

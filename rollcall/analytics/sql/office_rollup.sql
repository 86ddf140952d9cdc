SELECT year, CASE grouping(t.cri, t.centre_de_rattachement) WHEN 0 THEN 'office' WHEN 1 THEN 'region'
    ELSE 'all' END AS level,
    coalesce(t.cri, '') AS cri, coalesce(t.centre_de_rattachement, '') AS centre_de_rattachement,
    count(DISTINCT niu_id) AS taxpayers, count(*) AS filing_months,
        count(DISTINCT niu_id) FILTER (is_active) AS active_now
FROM present JOIN stored_taxpayers t USING (niu_id) GROUP BY year, ROLLUP (t.cri, t.centre_de_rattachement)

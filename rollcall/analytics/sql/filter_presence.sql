SELECT filter_id, m.year, m.month, count(niu_id) AS taxpayers, coalesce(sum(times_listed), 0)::BIGINT AS presence_rows
FROM filter_months m LEFT JOIN (FROM passing JOIN present USING (niu_id)) USING (filter_id, slot) GROUP BY ALL

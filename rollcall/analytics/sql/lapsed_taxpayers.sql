SELECT niu_id, niu, raison_sociale, centre_de_rattachement,
    count(*) FILTER (slot > slots - 15)::INT AS base_months, max(period_key) AS last_period,
    min(slots - slot)::INT AS months_absent
FROM stored_taxpayers JOIN present USING (niu_id) GROUP BY ALL HAVING months_absent >= 3 AND base_months >= 6

SELECT filter_id, m.year, m.month, count(*) FILTER (is_present) AS active,
    count(*) FILTER (slot = first_slot) AS new_count, count(*) FILTER (was_present AND NOT is_present) AS lapsed,
    avg(is_present::INT) FILTER (was_present) AS retention_rate
FROM filter_months m LEFT JOIN (FROM passing JOIN id_months USING (niu_id)) USING (filter_id, slot) GROUP BY ALL

SELECT year, month, count(*) FILTER (is_present) AS active, count(*) FILTER (slot = first_slot) AS new_count,
    count(*) FILTER (is_present AND was_present) AS retained,
    count(*) FILTER (is_present AND NOT was_present AND slot > first_slot) AS returning_count,
    count(*) FILTER (was_present AND NOT is_present) AS lapsed,
    avg(is_present::INT) FILTER (was_present) AS retention_rate
FROM id_months GROUP BY year, month

SELECT c.period_key AS cohort, i.period_key, i.period - c.period AS age_months, count(*) AS cohort_size,
    count(*) FILTER (is_present) AS present, avg(is_present::INT) AS share
FROM id_months i JOIN loaded_months c ON c.slot = i.first_slot WHERE i.slot >= i.first_slot GROUP BY ALL

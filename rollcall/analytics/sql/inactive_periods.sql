SELECT niu_id, year, month,
    CASE WHEN slot < first_slot THEN 'before' WHEN slot > last_slot THEN 'after' ELSE 'gap' END AS phase
FROM id_months WHERE NOT is_present

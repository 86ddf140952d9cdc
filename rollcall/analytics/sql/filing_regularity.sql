SELECT niu_id, string_agg(is_present::INT::VARCHAR, '' ORDER BY slot) AS pattern,
    count(*) FILTER (is_present)::INT AS months_present, count(*) FILTER (slot >= first_slot)::INT AS months_expected,
    avg(is_present::INT) FILTER (slot >= first_slot) AS regularity, max(slot - last_present)::INT AS longest_absence
FROM (
    SELECT *, max(slot) FILTER (is_present) OVER (PARTITION BY niu_id ORDER BY slot) AS last_present FROM id_months
) GROUP BY niu_id

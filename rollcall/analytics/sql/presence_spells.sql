WITH spells AS (
    SELECT niu_id, min(slot) AS first_slot, max(slot) AS last_slot, min(period_key) AS first_period,
        max(period_key) AS last_period, count(*)::INT AS months, max(slot) = max(slots) AS is_open
    FROM (SELECT *, slot - row_number() OVER (PARTITION BY niu_id ORDER BY slot) AS island FROM present)
    GROUP BY niu_id, island
)
SELECT niu_id, (row_number() OVER in_time)::INT AS spell_no, first_period, last_period, months,
    (first_slot - lag(last_slot) OVER in_time - 1)::INT AS gap_before, is_open
FROM spells WINDOW in_time AS (PARTITION BY niu_id ORDER BY first_slot)

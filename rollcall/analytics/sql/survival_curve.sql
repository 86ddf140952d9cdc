WITH stays AS (
    SELECT regime, (last_slot - first_slot + 1)::INT AS duration,
        last_slot = (SELECT max(slot) FROM loaded_months) AS is_censored
    FROM stored_taxpayers JOIN spans USING (niu_id) WHERE first_slot > 1
), durations AS (
    SELECT regime, duration,
        (SELECT count(*) FROM stays o WHERE o.regime = s.regime AND o.duration >= s.duration) AS at_risk,
        count(*) FILTER (NOT is_censored) AS ended, count(*) FILTER (is_censored) AS censored
    FROM stays s GROUP BY regime, duration
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY regime ORDER BY duration) AS survival FROM durations

WITH ids AS (
    SELECT niu_id, sum(times_listed)::BIGINT AS presence_rows, max(times_listed) AS most, max(period) AS newest,
        bool_or(slot = slots) AS is_current
    FROM present GROUP BY niu_id
)
SELECT * FROM (
    SELECT niu_id, unnest([
        CASE WHEN niu IS NULL THEN 'orphan_presence' END,
        CASE WHEN newest IS NULL THEN 'no_presence' END,
        CASE WHEN newest != last_seen_year::INT * 12 + last_seen_month - 1 THEN 'last_seen_differs' END,
        CASE WHEN is_active != coalesce(is_current, false) THEN 'active_flag_differs' END,
        CASE WHEN most > 1 THEN 'repeated_presence' END
    ]) AS problem, coalesce(presence_rows, 0) AS presence_rows
    FROM stored_taxpayers FULL JOIN ids USING (niu_id)
) WHERE problem IS NOT NULL

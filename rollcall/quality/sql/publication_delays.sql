WITH months AS (
    SELECT feed_id, make_date(year, month, 1) AS first_day, min(landed_at) AT TIME ZONE 'UTC' AS landed_at
    FROM workbooks JOIN snapshot_names USING (file_name) GROUP BY feed_id, year, month
)
SELECT feed_id, count(*) AS months, median(days) AS median_days, max(days) AS longest_days,
    count(*) FILTER (is_overtaken) AS months_out_of_order
FROM (
    SELECT feed_id, landed_at::DATE - last_day(first_day) AS days,
        EXISTS (
            FROM months l WHERE l.feed_id = m.feed_id AND l.first_day > m.first_day AND l.landed_at < m.landed_at
        ) AS is_overtaken
    FROM months m
) GROUP BY feed_id

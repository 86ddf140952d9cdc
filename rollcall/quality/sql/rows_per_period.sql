WITH files AS (
    SELECT printf('%04d-%02d', year, month) AS month_key, headers IS NULL AS is_unreadable,
        (SELECT count(*) FROM conformed c WHERE c.sheet_id = s.sheet_id) AS rows_read,
        (SELECT count(*) FROM conformed c WHERE c.sheet_id = s.sheet_id AND seven[3] != '') AS valid_rows
    FROM sheets s JOIN snapshot_names USING (file_name)
)
SELECT coalesce(month_key, 'total') AS period_key, count(*) AS files,
    count(*) FILTER (is_unreadable) AS unreadable_files,
    coalesce(sum(rows_read), 0)::BIGINT AS rows_read, coalesce(sum(valid_rows), 0)::BIGINT AS valid_rows
FROM files GROUP BY ROLLUP (month_key)

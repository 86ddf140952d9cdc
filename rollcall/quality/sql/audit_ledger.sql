WITH recorded AS (
    SELECT feed_id, period_year AS year, period_month AS month, count(*) AS entries,
        count(DISTINCT build_no) AS builds, max(build_no) AS last_build_no
    FROM load_ledger GROUP BY ALL
), judged AS (
    SELECT recorded.*, list_filter([
        IF(files IS NULL AND make_date(year, month, 1) BETWEEN '2021-01-01' AND '2026-03-01', 'file_gone', NULL),
        IF(make_date(year, month, 1) > '2026-03-01', 'future', NULL),
        IF(entries > builds, 'repeated_entry', NULL),
        IF(builds > 1, 'several_builds', NULL),
        IF(feed_id NOT IN (SELECT feed_id FROM feeds), 'unknown_feed', NULL)
    ], lambda finding: finding IS NOT NULL) AS findings
    FROM recorded
    LEFT JOIN (SELECT feed_id, year, month, count(*) AS files FROM landed GROUP BY ALL) USING (feed_id, year, month)
)
SELECT * FROM judged WHERE len(findings) > 0

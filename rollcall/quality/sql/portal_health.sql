WITH answers AS (FROM candidates JOIN portal_responses USING (uri)),
best AS (SELECT feed_id, min(priority) AS priority FROM answers WHERE http_status = 200 GROUP BY feed_id, year, month)
SELECT feed_id, count(attempt) AS requests, count(attempt) FILTER (http_status IS NULL) AS timeouts,
    count(*) FILTER (http_status NOT IN (200, 404)) AS errors,
    (SELECT count(*) FROM best b WHERE b.feed_id = f.feed_id) AS months_published,
    (SELECT b.priority FROM best b WHERE b.feed_id = f.feed_id
        GROUP BY b.priority ORDER BY count(*) DESC, b.priority LIMIT 1) AS usual_priority
FROM feeds f LEFT JOIN answers USING (feed_id) GROUP BY f.feed_id

SELECT feed_id, year, month, min(priority) AS priority, arg_min(uri, priority) AS uri, count(*)::INT AS spellings
FROM candidates WHERE uri IN (SELECT uri FROM portal_responses WHERE http_status = 200) GROUP BY feed_id, year, month

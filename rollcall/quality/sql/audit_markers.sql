WITH marked AS (
    SELECT feed_id, coalesce(trim(marker, white_space), '') AS text,
        CASE WHEN regexp_full_match(text, '[0-9]{4}-(0[1-9]|1[0-2])')
            THEN (2026 - text[1:4]::INT) * 12 + 3 - text[6:7]::INT END AS months_behind
    FROM feeds, rules
)
SELECT feed_id, text AS marker,
    CASE WHEN text = '' THEN 'missing' WHEN months_behind IS NULL THEN 'malformed' WHEN months_behind > 0 THEN 'stale'
        WHEN months_behind < 0 THEN 'ahead' WHEN files IS NULL THEN 'unfounded' ELSE 'current' END AS state,
    months_behind, files IS NOT NULL AS is_landed
FROM marked LEFT JOIN (
    SELECT feed_id, printf('%04d-%02d', year, month) AS text, count(*) AS files FROM landed GROUP BY ALL
) USING (feed_id, text)

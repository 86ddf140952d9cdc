SELECT (SELECT max(period_key) FROM cleaned_listings) AS latest_period,
    count(DISTINCT niu) FILTER (period = (SELECT max(period) FROM cleaned_listings)) AS active,
    count(DISTINCT niu) - count(DISTINCT niu) FILTER (period = (SELECT max(period)
        FROM cleaned_listings)) AS historical,
    count(DISTINCT niu) AS total, count(*) AS presence_rows
FROM valid

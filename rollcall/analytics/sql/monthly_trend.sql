WITH counts AS (SELECT year, month, period, slot, count(*) AS taxpayers FROM present GROUP BY ALL)
SELECT c.year, c.month, c.taxpayers, c.taxpayers - b.taxpayers AS change, y.taxpayers AS year_ago,
    (c.taxpayers - y.taxpayers) / y.taxpayers AS year_growth
FROM counts c LEFT JOIN counts b ON b.slot = c.slot - 1 LEFT JOIN counts y ON y.period = c.period - 12

SELECT year,
    nullif(count(*) FILTER (month = 1), 0) AS m01,
    nullif(count(*) FILTER (month = 2), 0) AS m02,
    nullif(count(*) FILTER (month = 3), 0) AS m03,
    nullif(count(*) FILTER (month = 4), 0) AS m04,
    nullif(count(*) FILTER (month = 5), 0) AS m05,
    nullif(count(*) FILTER (month = 6), 0) AS m06,
    nullif(count(*) FILTER (month = 7), 0) AS m07,
    nullif(count(*) FILTER (month = 8), 0) AS m08,
    nullif(count(*) FILTER (month = 9), 0) AS m09,
    nullif(count(*) FILTER (month = 10), 0) AS m10,
    nullif(count(*) FILTER (month = 11), 0) AS m11,
    nullif(count(*) FILTER (month = 12), 0) AS m12,
    count(DISTINCT niu_id) AS whole_year
FROM present GROUP BY year

SELECT niu, bare_niu, first_value(niu) OVER (PARTITION BY bare_niu ORDER BY times_listed DESC, niu) AS main_niu,
    count(*) OVER (PARTITION BY bare_niu)::INT AS variants, times_listed
FROM (SELECT niu, upper(regexp_replace(niu, '[^A-Za-z0-9]', '', 'g')) AS bare_niu, count(*) AS times_listed FROM valid
    GROUP BY niu)
WHERE bare_niu != '' QUALIFY variants > 1

SELECT year, from_office, to_office, count(*) AS moves, count(DISTINCT niu) AS taxpayers,
    count(*) / sum(count(*)) OVER (PARTITION BY year, from_office) AS share
FROM (
    SELECT niu, year, centre_de_rattachement AS to_office,
        lag(to_office) OVER (PARTITION BY niu ORDER BY period) AS from_office
    FROM monthly_rows
    WHERE regexp_matches(centre_de_rattachement, '\p{L}')
        AND regexp_replace(upper(strip_accents(centre_de_rattachement)), '[^A-Z0-9]', '', 'g')
            NOT IN ('1IND', '1QNAN', 'NA', 'NAN', 'NANA', 'NONE', 'NULL')
) WHERE from_office != to_office GROUP BY year, from_office, to_office

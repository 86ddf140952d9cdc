WITH listed AS (
    SELECT upper(regexp_replace(niu, '[^A-Za-z0-9]', '', 'g')) AS bare,
        regexp_replace(upper(strip_accents(raison_sociale)), '[^A-Z0-9]', '', 'g') AS name, count(*) AS times
    FROM valid WHERE bare != '' AND name != '' GROUP BY bare, name
)
SELECT niu, s.bare AS bare_niu, t.bare AS likely_niu, name AS shared_name,
    s.times AS times_listed, t.times AS likely_times_listed
FROM listed s JOIN listed t USING (name)
JOIN (SELECT DISTINCT niu FROM valid) ON upper(regexp_replace(niu, '[^A-Za-z0-9]', '', 'g')) = s.bare
WHERE levenshtein(s.bare, t.bare) = 1 AND t.times >= 3 * s.times
QUALIFY row_number() OVER (PARTITION BY niu ORDER BY t.times DESC, t.bare DESC, name DESC) = 1

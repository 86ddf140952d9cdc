WITH names AS (
    SELECT regexp_replace(upper(strip_accents(raison_sociale)), '[^A-Z0-9]', '', 'g') AS name, count(*) AS taxpayers
    FROM stored_taxpayers GROUP BY name HAVING length(name) >= 8
)
SELECT a.name AS name_a, b.name AS name_b, a.taxpayers AS taxpayers_a, b.taxpayers AS taxpayers_b
FROM names a JOIN names b ON a.name < b.name
WHERE CASE WHEN abs(length(a.name) - length(b.name)) <= 1 THEN levenshtein(a.name, b.name) = 1 END

WITH wanted AS (
    SELECT DISTINCT search_id, unnest(regexp_extract_all(upper(strip_accents(search_text)), '[A-Z0-9]+')) AS word
    FROM name_searches
), words AS (
    SELECT niu_id, unnest(regexp_extract_all(upper(strip_accents(raison_sociale)), '[A-Z0-9]+')) AS word
    FROM stored_taxpayers
), nearest AS (
    SELECT search_id, niu_id, s.word, min(levenshtein(s.word, w.word)) AS errors
    FROM wanted s JOIN words w ON levenshtein(s.word, w.word) <= (length(s.word) >= 4)::INT GROUP BY ALL
), matches AS (
    SELECT search_id, niu_id, sum(errors)::INT AS distance FROM nearest n GROUP BY search_id, niu_id
    HAVING count(*) = (SELECT count(*) FROM wanted s WHERE s.search_id = n.search_id)
)
SELECT search_id, row_number() OVER (PARTITION BY search_id ORDER BY distance, is_active DESC, niu_id)::INT AS place,
    niu_id, raison_sociale, distance, count(*) OVER (PARTITION BY search_id) AS hits
FROM matches JOIN stored_taxpayers USING (niu_id) QUALIFY place <= 10

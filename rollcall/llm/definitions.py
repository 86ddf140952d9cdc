"""DuckDB reference queries for the results expressible in SQL. They read views named after the input tables."""

URL_VERDICTS = """
WITH rules(rule_host, rule_path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'),
           ('org', '/fr/', 'allow')
), located AS (
    SELECT page_id,
           translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM located
LEFT JOIN rules ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

SOURCE_DIVERGENCES = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), used AS MATERIALIZED (
    SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), kept AS (
    SELECT lang, term, count(*) AS lang_count FROM used GROUP BY ALL HAVING count(DISTINCT doc) >= 10
), sources AS (
    SELECT DISTINCT lang, source FROM docs
), counts AS (
    SELECT lang, source, term, lang_count, coalesce(uses, 0) AS uses
    FROM sources JOIN kept USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS uses FROM used GROUP BY ALL) USING (lang, source, term)
), shares AS MATERIALIZED (
    SELECT lang, source, term, uses,
           (1 + 1000000000::HUGEINT * (uses + 2) // sum(uses + 2) OVER of_group)::BIGINT AS p,
           (1 + 1000000000::HUGEINT * (lang_count + 2) // sum(lang_count + 2) OVER of_group)::BIGINT AS q
    FROM counts WINDOW of_group AS (PARTITION BY lang, source)
), summed AS (
    SELECT lang, ours.source, theirs.source AS item,
           sum((ours.p - theirs.p) * (ours.p - theirs.p) // (ours.p + theirs.p)) AS value
    FROM shares AS ours JOIN shares AS theirs USING (lang, term) GROUP BY ALL
), valued AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0)::BIGINT AS value
    FROM sources JOIN (SELECT lang, source AS item FROM sources) USING (lang)
    LEFT JOIN summed USING (lang, source, item) WHERE item != source
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE uses > 0 AND p > q
)
SELECT *, (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM valued QUALIFY part = 'pair' OR rank <= 10
"""

INFILLED_DIGESTS = """
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[A-Za-z]+|[^A-Za-z]') AS units,
           len(units) AS n, sha256(concat('1:', doc_id)) AS digest,
           [('0x' || digest[8 * i - 7:8 * i])::BIGINT FOR i IN [1, 2, 3, 4]] AS h
    FROM documents
), cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
           coalesce(array_to_string(units[1:low], ''), '') AS head,
           coalesce(array_to_string(units[low + 1:high], ''), '') AS middle,
           coalesce(array_to_string(units[high + 1:n], ''), '') AS tail,
           CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
                WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM split
)
SELECT doc_id, n, form,
       IF(form = 'plain', NULL, length(head)) AS prefix_chars,
       IF(form = 'plain', NULL, length(middle)) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN concat('<P>', head, '<S>', tail, '<M>', middle)
                        WHEN 'spm' THEN concat('<S>', tail, '<P>', head, '<M>', middle)
                        ELSE whole END) AS output_sha256,
       sha256(whole) AS restored_sha256
FROM cut
"""

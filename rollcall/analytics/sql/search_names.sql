SELECT search_id, niu_id, niu, raison_sociale, is_active,
    CASE WHEN in_name AND in_acronym THEN 'both' WHEN in_name THEN 'name' ELSE 'acronym' END AS matched_on
FROM (
    SELECT *, lower(trim(search_text, white_space)) AS needle,
        contains(lower(raison_sociale), needle) AS in_name, contains(lower(sigle), needle) AS in_acronym
    FROM name_searches, stored_taxpayers, rules
) WHERE needle != '' AND (in_name OR in_acronym)

WITH contents AS (
    SELECT period_key, list(DISTINCT niu) AS keys,
        list_sort(list(DISTINCT [raison_sociale, sigle, niu, activite_principale, regime, cri,
            centre_de_rattachement])) AS records
    FROM valid GROUP BY period_key
)
SELECT a.period_key AS earlier, b.period_key AS later, len(list_intersect(a.keys, b.keys)) AS common_keys,
    common_keys / (len(a.keys) + len(b.keys) - common_keys) AS overlap, a.records = b.records AS same_content
FROM contents a JOIN contents b ON a.period_key < b.period_key

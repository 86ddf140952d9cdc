SELECT niu, year, month, count(*) AS times_listed, count(DISTINCT file_id) AS files,
    count(DISTINCT [raison_sociale, sigle, activite_principale, regime, cri, centre_de_rattachement]) AS variants,
    list_filter([
        CASE WHEN count(DISTINCT activite_principale) > 1 THEN 'activite_principale' END,
        CASE WHEN count(DISTINCT centre_de_rattachement) > 1 THEN 'centre_de_rattachement' END,
        CASE WHEN count(DISTINCT cri) > 1 THEN 'cri' END,
        CASE WHEN count(DISTINCT raison_sociale) > 1 THEN 'raison_sociale' END,
        CASE WHEN count(DISTINCT regime) > 1 THEN 'regime' END,
        CASE WHEN count(DISTINCT sigle) > 1 THEN 'sigle' END
    ], lambda name: name IS NOT NULL) AS conflicting_columns
FROM valid GROUP BY niu, year, month HAVING count(*) > 1

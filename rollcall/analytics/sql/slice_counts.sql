SELECT slicer, value, count(*) AS total, count(*) FILTER (is_active) AS active
FROM stored_taxpayers UNPIVOT (value FOR slicer IN (activite_principale, regime, cri, centre_de_rattachement))
GROUP BY slicer, value
UNION ALL
SELECT 'all', '', count(*), count(*) FILTER (is_active) FROM stored_taxpayers

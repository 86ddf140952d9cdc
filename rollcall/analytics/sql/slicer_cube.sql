SELECT year, month,
    concat(1 - grouping(t.regime), 1 - grouping(t.cri), 1 - grouping(t.activite_principale)) AS sliced_by,
    coalesce(t.regime, '') AS regime, coalesce(t.cri, '') AS cri,
        coalesce(t.activite_principale, '') AS activite_principale,
    count(*) AS taxpayers, count(*) FILTER (slot = first_slot) AS new_taxpayers
FROM present JOIN spans USING (niu_id) JOIN stored_taxpayers t USING (niu_id)
GROUP BY year, month, CUBE (t.regime, t.cri, t.activite_principale)

SELECT niu, m.niu_id, CASE WHEN s.niu_id IS NULL THEN 'added' ELSE 'changed' END AS change,
    list_filter([
        CASE WHEN s.activite_principale != m.activite_principale THEN 'activite_principale' END,
        CASE WHEN s.centre_de_rattachement != m.centre_de_rattachement THEN 'centre_de_rattachement' END,
        CASE WHEN s.cri != m.cri THEN 'cri' END,
        CASE WHEN s.is_active != m.is_active THEN 'is_active' END,
        CASE WHEN s.raison_sociale != m.raison_sociale THEN 'raison_sociale' END,
        CASE WHEN s.regime != m.regime THEN 'regime' END,
        CASE WHEN s.sigle != m.sigle THEN 'sigle' END
    ], lambda name: name IS NOT NULL) AS changed_columns
FROM merged_taxpayers m LEFT JOIN stored_taxpayers s USING (niu) WHERE change = 'added' OR len(changed_columns) > 0

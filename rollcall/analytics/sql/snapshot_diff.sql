WITH states AS (SELECT monthly_rows.*, slot FROM monthly_rows JOIN listed_months USING (period))
SELECT coalesce(n.niu, b.niu) AS niu, m.year, m.month,
    CASE WHEN b.niu IS NULL THEN 'added' WHEN n.niu IS NULL THEN 'removed' ELSE 'changed' END AS change,
    list_filter([
        CASE WHEN n.activite_principale != b.activite_principale THEN 'activite_principale' END,
        CASE WHEN n.centre_de_rattachement != b.centre_de_rattachement THEN 'centre_de_rattachement' END,
        CASE WHEN n.cri != b.cri THEN 'cri' END,
        CASE WHEN n.raison_sociale != b.raison_sociale THEN 'raison_sociale' END,
        CASE WHEN n.regime != b.regime THEN 'regime' END,
        CASE WHEN n.sigle != b.sigle THEN 'sigle' END
    ], lambda name: name IS NOT NULL) AS changed_columns
FROM states n FULL JOIN states b ON b.niu = n.niu AND b.slot + 1 = n.slot
JOIN listed_months m ON m.slot = coalesce(n.slot, b.slot + 1)
WHERE m.slot > 1 AND (change != 'changed' OR len(changed_columns) > 0)

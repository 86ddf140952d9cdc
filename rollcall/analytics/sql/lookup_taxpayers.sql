SELECT lookup_id, r.niu, t.niu_id IS NOT NULL AS found, t.niu_id,
    raison_sociale, sigle, activite_principale, regime, cri, centre_de_rattachement, is_active,
    CASE WHEN found THEN coalesce(listed, []) END AS months
FROM requests r LEFT JOIN stored_taxpayers t ON t.niu = r.niu AND r.niu != ''
LEFT JOIN (SELECT niu_id, list(period_key ORDER BY slot) AS listed FROM present
    GROUP BY niu_id) p ON p.niu_id = t.niu_id

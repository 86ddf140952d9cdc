SELECT niu_id::INT AS niu_id, niu, raison_sociale, sigle, activite_principale, regime, cri, centre_de_rattachement,
    year AS last_seen_year, month AS last_seen_month, period = (SELECT max(period) FROM cleaned_listings) AS is_active
FROM last_rows JOIN rebuilt_ids USING (niu)

SELECT file_id, row_pos, year, month,
    raison_sociale, sigle, niu, activite_principale, regime, cri, centre_de_rattachement
FROM valid WHERE period = (SELECT max(period) FROM cleaned_listings)

SELECT niu, year, month, raison_sociale, sigle, activite_principale, regime, cri, centre_de_rattachement,
    file_id, row_pos, times_listed
FROM monthly_rows

SELECT sheet_id, row_pos, year, month, seven[1] AS raison_sociale, seven[2] AS sigle, seven[3] AS niu,
    seven[4] AS activite_principale, seven[5] AS regime, seven[6] AS cri, seven[7] AS centre_de_rattachement
FROM conformed WHERE NOT is_blank

SELECT centre_de_rattachement,
    row_number() OVER (PARTITION BY centre_de_rattachement ORDER BY count(*) DESC, activite_principale)::INT AS place,
    activite_principale, count(*) AS taxpayers,
        count(*) / sum(count(*)) OVER (PARTITION BY centre_de_rattachement) AS share
FROM stored_taxpayers WHERE is_active AND activite_principale != ''
GROUP BY centre_de_rattachement, activite_principale QUALIFY place <= 5

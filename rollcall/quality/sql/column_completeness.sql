WITH cleaned AS (
    FROM cleaned_listings UNPIVOT (value FOR column_name IN (raison_sociale, sigle, niu, activite_principale, regime,
        cri, centre_de_rattachement))
), typed AS (
    FROM listings UNPIVOT (typed FOR column_name IN (raison_sociale, sigle, niu, activite_principale, regime, cri,
        centre_de_rattachement))
)
SELECT year, month, column_name, count(*) AS total, count(*) FILTER (value = '') AS missing,
    count(*) FILTER (value != '' AND value != typed) AS altered, count(DISTINCT nullif(value, '')) AS distinct_values,
    max(length(value))::INT AS max_length, avg((value != '')::INT) AS fill_rate
FROM cleaned LEFT JOIN typed USING (file_id, row_pos, column_name) GROUP BY ALL

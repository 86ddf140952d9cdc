WITH cells AS (
    FROM valid UNPIVOT (value FOR column_name IN (raison_sociale, sigle, activite_principale, regime, cri,
        centre_de_rattachement))
), newest AS (
    FROM last_rows UNPIVOT (value FOR column_name IN (raison_sociale, sigle, activite_principale, regime, cri,
        centre_de_rattachement))
)
SELECT niu, column_name, c.value AS known_value, c.period_key AS value_period, n.period_key AS last_seen
FROM newest n JOIN cells c USING (niu, column_name) WHERE n.value = '' AND c.value != ''
QUALIFY row_number() OVER (PARTITION BY niu, column_name ORDER BY c.period DESC, c.file_id DESC, c.row_pos DESC) = 1

WITH changes AS (
    SELECT *, [raison_sociale, sigle, activite_principale, regime, cri, centre_de_rattachement] AS state,
        state IS DISTINCT FROM lag(state) OVER (PARTITION BY niu ORDER BY period) AS is_change
    FROM monthly_rows
), versions AS (
    SELECT niu, version, raison_sociale, sigle, activite_principale, regime, cri, centre_de_rattachement,
        min(period_key) AS valid_from, count(*)::INT AS months_listed
    FROM (SELECT *, sum(is_change::INT) OVER (PARTITION BY niu ORDER BY period)::INT AS version FROM changes)
    GROUP BY ALL
)
SELECT * EXCLUDE (months_listed), lead(valid_from) OVER (PARTITION BY niu ORDER BY version) AS valid_to, months_listed
FROM versions

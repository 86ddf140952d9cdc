WITH listed AS (
    SELECT niu_id, max(period_year * 12 + period_month - 1) AS last, count(*) AS all_rows,
        count(DISTINCT (period_year, period_month)) AS months
    FROM stored_presence JOIN stored_taxpayers USING (niu_id) GROUP BY niu_id
), repaired AS (
    SELECT *, coalesce(last // 12, last_seen_year)::SMALLINT AS new_year,
        coalesce(last % 12 + 1, last_seen_month)::SMALLINT AS new_month,
        coalesce(last = (SELECT max(last) FROM listed), false) AS new_active
    FROM stored_taxpayers LEFT JOIN listed USING (niu_id)
)
SELECT niu_id, niu, raison_sociale, sigle, activite_principale, regime, cri, centre_de_rattachement,
    new_year AS last_seen_year, new_month AS last_seen_month, new_active AS is_active,
    coalesce(months, 0) AS presence_rows, coalesce(all_rows - months, 0) AS repeats_removed,
    new_year != last_seen_year OR new_month != last_seen_month OR new_active != is_active AS was_corrected
FROM repaired

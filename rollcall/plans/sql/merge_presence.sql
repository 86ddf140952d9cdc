SELECT niu_id, year, month FROM valid JOIN merged_ids USING (niu)
UNION ALL
SELECT niu_id, period_year, period_month
FROM stored_presence ANTI JOIN listed_months ON period_year = year AND period_month = month

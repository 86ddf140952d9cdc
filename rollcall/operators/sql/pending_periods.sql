SELECT feed_id, printf('%04d-%02d', year, month) AS period_key, 2026 * 12 + 2 - period AS months_behind,
    EXISTS (FROM landed l WHERE l.feed_id = m.feed_id AND l.year = m.year AND l.month = m.month) AS is_landed
FROM feed_months m
WHERE NOT EXISTS (FROM load_ledger l WHERE l.feed_id = m.feed_id AND period_year = m.year AND period_month = m.month)

SELECT feed_id, year, month, file_name,
    EXISTS (FROM landed l WHERE l.feed_id = m.feed_id AND l.year = m.year AND l.month = m.month) AS other_spelling
FROM feed_months m ANTI JOIN workbooks USING (feed_id, file_name)

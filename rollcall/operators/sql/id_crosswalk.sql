SELECT niu, s.niu_id AS old_id, r.niu_id AS new_id,
    CASE WHEN old_id IS NULL THEN 'added' WHEN new_id IS NULL THEN 'dropped'
         WHEN old_id = new_id THEN 'same' ELSE 'renumbered' END AS status
FROM stored_taxpayers s FULL JOIN rebuilt_ids r USING (niu)

SELECT niu_id::INT AS niu_id, year, month FROM valid JOIN rebuilt_ids USING (niu)

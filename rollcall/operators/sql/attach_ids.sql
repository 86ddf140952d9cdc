SELECT file_id, row_pos, niu_id, year, month FROM valid JOIN stored_taxpayers USING (niu)

SELECT niu, niu_id, year AS first_year, month AS first_month, file_id, row_pos FROM unseen

SELECT filter_id, niu_id, niu, raison_sociale, count(*)::INT AS months_present
FROM passing JOIN present USING (niu_id) JOIN filter_months USING (filter_id, slot) GROUP BY ALL

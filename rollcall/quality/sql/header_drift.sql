SELECT sheet_id,
    list_filter(expected_headers, lambda name: NOT list_contains(found, name)) AS missing_columns,
    list_filter(expected_headers, lambda name: len(list_filter(found, lambda h: h = name)) > 1) AS repeated_columns,
    list_filter(found, lambda h: NOT list_contains(expected_headers || ['', 'N°', 'N', 'Nº'], h)) AS extra_headers,
    (SELECT count(*) FROM sheet_rows r WHERE r.sheet_id = s.sheet_id) AS sheet_row_count
FROM sheet_headers s, rules

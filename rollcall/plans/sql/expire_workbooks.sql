SELECT feed_id, file_name, CASE WHEN year IS NULL THEN 'ignore' WHEN year < 2021 THEN 'delete'
    ELSE 'keep' END AS action,
    octet_length(file_bytes) AS size_bytes
FROM workbooks LEFT JOIN snapshot_names USING (file_name)

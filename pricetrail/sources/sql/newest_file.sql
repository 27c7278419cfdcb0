SELECT * FROM snapshot_files ORDER BY last_modified DESC, file_name LIMIT 1

SELECT * FROM snapshot_files WHERE file_name NOT IN (SELECT source_filename FROM snapshot_rows)

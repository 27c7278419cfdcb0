SELECT file_name, last_modified, count(source_filename) AS n_rows, count(DISTINCT id) AS n_cars,
       max(collected_at) AS collected_at,
       file_name = (SELECT file_name FROM {{sources/newest_file}}) AS is_newest
FROM snapshot_files LEFT JOIN snapshot_rows ON source_filename = file_name
GROUP BY file_name, last_modified

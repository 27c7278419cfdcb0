SELECT source_filename, collected_at, count(*) AS n_rows,
       strftime(collected_at, 'cars-%Y-%m-%d %H:%M:%S.%f.csv') AS snapshot_name
FROM snapshot_rows WHERE collected_at IS NOT NULL GROUP BY ALL

WITH flags AS (SELECT source_filename, COLUMNS(* EXCLUDE source_filename) IS NULL FROM snapshot_rows)
SELECT source_filename, column_name, count(*) FILTER (is_missing) AS n_null, count(*) AS n_rows
FROM (UNPIVOT flags ON COLUMNS(* EXCLUDE source_filename) INTO NAME column_name VALUE is_missing)
GROUP BY ALL HAVING n_null > 0

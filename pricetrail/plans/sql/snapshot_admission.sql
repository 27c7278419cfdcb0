WITH RECURSIVE counted AS MATERIALIZED (
    SELECT file_name, (row_number() OVER (ORDER BY last_modified, file_name))::INT AS arrival_no,
           count(source_filename) AS n_rows, count(*) FILTER (has_null) AS n_null_rows,
           count(DISTINCT id) FILTER (copies > 1) AS n_repeated_ids,
           count(source_filename) - count(rub) AS n_unpriced
    FROM snapshot_files
    LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY source_filename, id) AS copies
               FROM {{plans/priced_rows}}) ON source_filename = file_name
    GROUP BY file_name, last_modified
), judged(arrival_no, verdict, mark) AS (
    SELECT 0, '', max(source_filename) FROM fact_cars
    UNION ALL
    SELECT c.arrival_no,
           CASE WHEN n_rows = 0 THEN 'empty' WHEN file_name < mark THEN 'stale'
                WHEN n_null_rows > 0 THEN 'null_value' WHEN n_repeated_ids > 0 THEN 'repeated_id'
                WHEN n_unpriced > 0 THEN 'no_rate' ELSE 'accepted' END AS found,
           if(found = 'accepted', file_name, mark)
    FROM judged j JOIN counted c ON c.arrival_no = j.arrival_no + 1
)
SELECT counted.*, verdict FROM counted JOIN judged USING (arrival_no)

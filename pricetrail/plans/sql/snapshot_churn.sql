WITH offers AS MATERIALIZED (
    SELECT source_filename, dense_rank() OVER (ORDER BY source_filename) AS place, id,
           min(source_filename) OVER (PARTITION BY id) AS first_file,
           list_sort(list(DISTINCT coalesce(price::TEXT, '') || coalesce(' ' || currency, ''))) AS asked
    FROM snapshot_rows WHERE id IS NOT NULL GROUP BY source_filename, id
)
SELECT max(a.source_filename) AS source_filename, count(a.id) AS n_cars,
       count(*) FILTER (a.first_file = a.source_filename) AS n_new,
       count(*) FILTER (a.first_file < a.source_filename AND b.id IS NULL) AS n_returned,
       count(*) FILTER (a.id IS NULL) AS n_removed, count(*) FILTER (a.asked <> b.asked) AS n_repriced,
       n_removed > count(b.id) / 5 AS is_suspect
FROM offers a FULL JOIN offers b ON b.id = a.id AND b.place + 1 = a.place
GROUP BY coalesce(a.place, b.place + 1) HAVING count(a.id) > 0

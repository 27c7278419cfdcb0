SELECT mark, model, count(*) AS est_rows, (sum(count(*)) OVER ())::BIGINT AS n_total
FROM snapshot_rows WHERE mark IS NOT NULL AND model IS NOT NULL
GROUP BY mark, model QUALIFY est_rows * 100 >= n_total

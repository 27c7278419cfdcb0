SELECT date_trunc('week', collected_at)::DATE AS week_start, mark, model, currency, count(*) AS n_rows,
       sum(price)::DOUBLE / count(*) AS avg_price, min(price) AS min_price, max(price) AS max_price
FROM snapshot_rows
WHERE COLUMNS(['collected_at', 'mark', 'model', 'currency', 'price']) IS NOT NULL
GROUP BY ALL

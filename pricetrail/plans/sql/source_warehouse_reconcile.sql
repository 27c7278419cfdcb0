WITH a AS (SELECT currency, count(*) AS n, sum(price) AS total FROM cars GROUP BY ALL),
b AS (
    SELECT currency, count(*) AS n, sum(price) AS total FROM snapshot_rows
    WHERE currency IS NOT NULL AND source_filename = (SELECT file_name FROM {{sources/newest_file}})
    GROUP BY ALL
), c AS (
    SELECT currency_code_foreign AS currency, count(*) AS n, sum(price_foreign) AS total
    FROM fact_cars WHERE is_current GROUP BY ALL
)
SELECT currency, coalesce(a.n, 0) AS n_source, coalesce(b.n, 0) AS n_snapshot,
       coalesce(c.n, 0) AS n_warehouse, coalesce(a.total, 0)::DECIMAL(28, 2) AS source_total,
       coalesce(b.total, 0)::DECIMAL(28, 2) AS snapshot_total,
       coalesce(c.total, 0)::DECIMAL(28, 2) AS warehouse_total,
       n_source = n_snapshot AND source_total = snapshot_total AS export_agrees,
       n_snapshot = n_warehouse AND snapshot_total = warehouse_total AS load_agrees
FROM a FULL JOIN b USING (currency) FULL JOIN c USING (currency)

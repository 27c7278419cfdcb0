WITH fetched AS MATERIALIZED {{sources/xml_rates_scan}},
revised AS (
    SELECT rate_date, currency, a.unit_rate AS old_rate, f.unit_rate AS new_rate
    FROM rate_archive a FULL JOIN fetched f USING (rate_date, currency)
    WHERE a.unit_rate IS DISTINCT FROM f.unit_rate
)
SELECT *,
       CASE WHEN old_rate IS NULL THEN 'added' WHEN new_rate IS NULL THEN 'dropped'
            ELSE 'changed' END AS revision,
       (SELECT count(*) FROM fact_cars
        WHERE currency_code_foreign = currency
          AND effective_from::DATE - greatest(isodow(effective_from) - 5, 0)::INT = rate_date
       ) AS n_versions
FROM revised
WHERE rate_date IN (SELECT rate_date FROM rate_archive INTERSECT SELECT rate_date FROM fetched)

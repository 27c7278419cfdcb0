SELECT s.business_date, s.currency, unit_rate, count(*) AS n_rows,
       sum(price)::DECIMAL(28, 2) AS total_foreign, sum(price::DECIMAL(28, 2) * unit_rate) AS total_rub
FROM (SELECT *, collected_at::DATE - greatest(isodow(collected_at) - 5, 0)::INT AS business_date
      FROM snapshot_rows WHERE collected_at IS NOT NULL AND currency IS NOT NULL) s
LEFT JOIN {{sources/xml_rates_scan}} r ON r.rate_date = s.business_date AND r.currency = s.currency
GROUP BY ALL

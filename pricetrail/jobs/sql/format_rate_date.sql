SELECT collected_at::DATE - greatest(isodow(collected_at) - 5, 0)::INT AS business_date,
       count(*) AS n_rows, strftime(business_date, '%d/%m/%Y') AS rate_request
FROM snapshot_rows WHERE collected_at IS NOT NULL GROUP BY business_date

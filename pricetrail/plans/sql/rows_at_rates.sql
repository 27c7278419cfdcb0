-- The snapshot rows, priced from the daily sets in `rates`.
WITH dated AS (
    SELECT *, collected_at::DATE - greatest(isodow(collected_at) - 5, 0)::INT AS business_date,
           (SELECT max(rate_date) FROM rates WHERE rate_date <= business_date) AS rate_date
    FROM snapshot_rows
)
SELECT dated.*, unit_rate AS ex_rate,
       try_cast(price::DECIMAL(28, 2) * unit_rate AS DECIMAL(28, 10)) AS rub,
       id IS NULL OR mark IS NULL OR model IS NULL OR engine_volume IS NULL
           OR year_of_manufacture IS NULL OR currency IS NULL OR price IS NULL
           OR collected_at IS NULL AS has_null
FROM dated LEFT JOIN rates USING (rate_date, currency)

WITH days AS (
    SELECT unnest(generate_series(min(rate_date), max(rate_date), INTERVAL 1 DAY))::DATE AS calendar_date
    FROM rate_archive
), dated AS (
    SELECT *, calendar_date - greatest(isodow(calendar_date) - 5, 0)::INT AS business_date,
           (SELECT max(rate_date) FROM rate_archive WHERE rate_date <= business_date) AS rate_date
    FROM days
)
SELECT calendar_date, currency, rate_date, unit_rate, rate_date < business_date AS is_fallback,
       (calendar_date - rate_date)::INT AS age_days
FROM dated JOIN rate_archive USING (rate_date)

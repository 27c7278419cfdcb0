WITH spells AS MATERIALIZED (FROM {{plans/listing_spells}} JOIN dim_cars USING (car_sk)),
endings AS (
    SELECT mark, days_listed,
           (SELECT count(*) FROM spells o
            WHERE o.mark = s.mark AND o.days_listed >= s.days_listed) AS n_at_risk,
           count(*) AS n_ended
    FROM spells s WHERE listed_to IS NOT NULL GROUP BY mark, days_listed
)
SELECT *, product(1 - n_ended / n_at_risk) OVER (PARTITION BY mark ORDER BY days_listed) AS survival
FROM endings

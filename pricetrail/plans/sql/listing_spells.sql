WITH lasting AS (
    SELECT *, coalesce(effective_to, 'infinity') AS finish FROM fact_cars WHERE finish > effective_from
), starts AS (
    SELECT DISTINCT car_sk, effective_from AS listed_from FROM lasting v
    WHERE NOT EXISTS (FROM lasting o WHERE o.car_sk = v.car_sk
                      AND o.effective_from < v.effective_from AND o.finish >= v.effective_from)
), spells AS (
    SELECT v.car_sk, listed_from, nullif(max(finish), 'infinity') AS listed_to, count(*) AS n_versions
    FROM lasting v ASOF JOIN starts s ON s.car_sk = v.car_sk AND v.effective_from >= s.listed_from
    GROUP BY ALL
)
SELECT car_sk, (row_number() OVER (PARTITION BY car_sk ORDER BY listed_from))::INT AS spell_no,
       listed_from, listed_to, n_versions,
       (coalesce(listed_to, (SELECT max(effective_from) FROM fact_cars))::DATE
           - listed_from::DATE)::INT AS days_listed
FROM spells

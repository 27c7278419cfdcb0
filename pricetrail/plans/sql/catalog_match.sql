WITH offered AS (
    SELECT * REPLACE (lower(trim(mark, ' ' || chr(160))) AS mark,
                      lower(trim(model, ' ' || chr(160))) AS model)
    FROM cars
), known AS (
    SELECT * REPLACE (lower(trim(mark, ' ' || chr(160))) AS mark,
                      lower(trim(model, ' ' || chr(160))) AS model)
    FROM car_catalog WHERE id IS NOT NULL
), matched AS (
    SELECT o.id, count(k.id) AS same_mark, count(*) FILTER (k.model = o.model) AS same_model,
           min(k.id) FILTER (k.model = o.model AND k.engine_volume = o.engine_volume
                             AND k.year_of_manufacture = o.year_of_manufacture) AS catalog_id
    FROM offered o LEFT JOIN known k USING (mark) GROUP BY o.id
)
SELECT id,
       CASE WHEN catalog_id IS NOT NULL THEN 'variant' WHEN same_model > 0 THEN 'model'
            WHEN same_mark > 0 THEN 'mark' ELSE 'none' END AS match_level,
       catalog_id
FROM matched

WITH records AS (
    SELECT line_id, CASE WHEN len(fields) = 5 THEN [nullif(x, '') FOR x IN fields] END AS f
    FROM {{sources/price_list_fields}}
), typed AS (
    SELECT line_id, f, f[1] AS brand, f[2] AS model,
           try_cast(regexp_extract(f[3], '^ *(-?\d+(\.\d+)?) *$', 1) AS DECIMAL(4, 1)) AS engine_capacity,
           try_cast(regexp_extract(f[4], '^ *(-?\d+) *$', 1) AS INT) AS prod_year,
           try_cast(regexp_extract(f[5], '^ *(-?\d+(\.\d+)?) *$', 1) AS DECIMAL(18, 2)) AS price_usd
    FROM records
)
SELECT * EXCLUDE (f),
       CASE WHEN f IS NULL THEN 'malformed'
            WHEN list_count(f) > list_count(
                    [brand, model, engine_capacity::TEXT, prod_year::TEXT, price_usd::TEXT])
                THEN 'bad_value'
            WHEN list_count(f) < 5 THEN 'incomplete'
            ELSE 'ok' END AS status
FROM typed

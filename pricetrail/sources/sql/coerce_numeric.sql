SELECT line_id, fields[5] AS price_text,
       try_cast(regexp_extract(fields[5], '^ *(-?\d+(\.\d+)?) *$', 1) AS DECIMAL(18, 2)) AS price_usd
FROM {{sources/price_list_fields}}

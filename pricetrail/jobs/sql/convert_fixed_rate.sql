SELECT brand, model, engine_capacity, prod_year, price
FROM {{jobs/converted_price_list}} WHERE status != 'malformed'

SELECT car_sk, month, max_price - min_price AS price_range FROM {{jobs/monthly_price_stats}}

SELECT * FROM {{plans/price_dynamics}} WHERE model = 'Tilvara'

SELECT * FROM {{plans/price_dynamics}} WHERE mark = 'Orvane'

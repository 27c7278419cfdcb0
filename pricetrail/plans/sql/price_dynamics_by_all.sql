SELECT * FROM {{plans/price_dynamics}}
WHERE mark = 'Orvane' AND model = 'Tilvara' AND year_of_manufacture = 2022

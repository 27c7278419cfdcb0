SELECT * FROM {{plans/price_dynamics}} WHERE year_of_manufacture = 2022

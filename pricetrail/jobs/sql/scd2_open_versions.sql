SELECT * FROM {{jobs/column_defaults}}
ANTI JOIN {{jobs/current_rows}} USING (car_sk, price_foreign, currency_code_foreign, price_rub, ex_rate)

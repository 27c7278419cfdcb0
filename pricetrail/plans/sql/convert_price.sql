SELECT source_filename, id, currency, price, rate_date, ex_rate, rub FROM {{plans/priced_rows}}

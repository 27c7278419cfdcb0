SELECT currency_code_foreign, date_trunc('month', effective_from)::TIMESTAMP AS month,
       count(*) AS n_steps,
       sum((price_foreign::DECIMAL(20, 2) - old.price_foreign) * old.ex_rate) AS seller_effect,
       sum((ex_rate::DECIMAL(20, 8) - old.ex_rate) * price_foreign) AS rate_effect,
       seller_effect + rate_effect AS total_change
FROM {{plans/version_steps}}
WHERE old.effective_to = effective_from AND old.currency_code_foreign = currency_code_foreign
GROUP BY currency_code_foreign, month

SELECT DISTINCT * EXCLUDE (business_date, rate_date, has_null),
       CASE WHEN id IS NULL OR currency IS NULL OR price IS NULL OR collected_at IS NULL
                THEN 'incomplete'
            WHEN rub IS NULL THEN 'no_rate' ELSE 'priced' END AS route
FROM {{plans/priced_rows}}

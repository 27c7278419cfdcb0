WITH judged AS (
    SELECT fetch_id, requested_date, fetched_at, len(entries) AS size,
           try_strptime(regexp_extract(date_text, '^\d\d\.\d\d\.\d{4}$'), '%d.%m.%Y')::DATE AS day,
           CASE WHEN http_status IS DISTINCT FROM 200 OR coalesce(payload, '') = ''
                    THEN 'no_response'
                WHEN entries IS NULL THEN 'malformed'
                WHEN day IS NULL THEN 'bad_date'
                WHEN size = 0 THEN 'empty'
                WHEN fetch_id IN (SELECT fetch_id FROM {{sources/rate_entries}}
                                  WHERE coalesce(currency, '') = '' OR unit_rate IS NULL)
                    THEN 'bad_entry'
                ELSE 'good' END AS verdict
    FROM rate_documents LEFT JOIN {{sources/well_formed_documents}} USING (fetch_id)
)
SELECT fetch_id, requested_date, verdict,
       CASE WHEN verdict = 'good' THEN day END AS rate_date,
       CASE WHEN verdict = 'good' THEN size END AS n_entries,
       verdict = 'good' AND row_number() OVER (
           PARTITION BY verdict, day ORDER BY fetched_at DESC, fetch_id DESC) = 1 AS is_used
FROM judged

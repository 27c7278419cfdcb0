WITH listed AS (
    SELECT fetch_id, generate_subscripts(entries, 1)::INT AS entry_no, unnest(entries) AS entry
    FROM {{sources/well_formed_documents}}
), texts AS (
    SELECT fetch_id, entry_no,
           regexp_extract_all(entry, '<CharCode>\s*([^<]*?)\s*<', 1)[1] AS currency,
           regexp_extract_all(entry, '<Name>\s*([^<]*?)\s*<', 1)[1] AS name,
           regexp_extract_all(entry, '<Nominal>\s*([^<]*?)\s*<', 1)[1] AS nominal_text,
           regexp_extract_all(entry, '<Value>\s*([^<]*?)\s*<', 1)[1] AS value_text,
           regexp_extract_all(entry, '<VunitRate>\s*([^<]*?)\s*<', 1)[1] AS rate_text
    FROM listed
)
SELECT fetch_id, entry_no, currency, nullif(name, '') AS currency_name, rate_text,
       try_cast(regexp_extract(nominal_text, '^\d+$') AS INT) AS nominal,
       try_cast(replace(regexp_extract(value_text, '^\d+([.,]\d+)?$'), ',', '.')
                AS DECIMAL(18, 4)) AS quoted_value,
       try_cast(replace(regexp_extract(rate_text, '^\d+([.,]\d+)?$'), ',', '.')
                AS DECIMAL(18, 8)) AS unit_rate
FROM texts

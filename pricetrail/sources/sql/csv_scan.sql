WITH split AS (
    SELECT line_id, file_name,
           regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS raw,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){8}') AS is_record,
           CASE WHEN is_record THEN
               [nullif(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), '') FOR x IN raw] END AS f
    FROM upload_lines WHERE line_no <> 1 AND line_text <> ''
), typed AS (
    SELECT line_id, file_name AS source_filename, is_record, f,
           try_cast(regexp_extract(f[1], '^ *(-?\d+) *$', 1) AS BIGINT) AS id,
           f[2] AS mark, f[3] AS model,
           try_cast(regexp_extract(f[4], '^ *(-?\d+(\.\d+)?) *$', 1) AS DECIMAL(4, 1)) AS engine_volume,
           try_cast(regexp_extract(f[5], '^ *(-?\d+) *$', 1) AS INT) AS year_of_manufacture,
           f[6] AS currency,
           try_cast(regexp_extract(f[7], '^ *(-?\d+(\.\d+)?) *$', 1) AS DECIMAL(18, 2)) AS price,
           try_cast(regexp_extract(f[8], '^\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?$')
                    AS TIMESTAMP) AS collected_at
    FROM split
)
SELECT * EXCLUDE (is_record, f),
       CASE WHEN NOT is_record THEN 'malformed'
            WHEN list_count(f) > list_count([id::TEXT, mark, model, engine_volume::TEXT,
                    year_of_manufacture::TEXT, currency, price::TEXT, collected_at::TEXT])
                THEN 'bad_value'
            WHEN list_count(f) < 8 THEN 'incomplete'
            ELSE 'ok' END AS status
FROM typed

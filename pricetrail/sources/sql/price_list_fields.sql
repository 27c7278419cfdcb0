SELECT line_id,
       CASE WHEN regexp_full_match(line_text || ';', '(("([^"]|"")*"|[^";]*);)+') THEN
           [if(x LIKE '"%', replace(x[2:-2], '""', '"'), x)
            FOR x IN regexp_extract_all(line_text || ';', '("(?:[^"]|"")*"|[^";]*);', 1)]
       END AS fields
FROM price_list_lines WHERE line_no <> 1

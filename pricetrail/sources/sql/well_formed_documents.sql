-- DuckDB has no XML parser, so this recognises the bank's flat layout only.
SELECT fetch_id, regexp_extract(payload, '<ValCurs[^>]*\sDate="([^"]*)"', 1) AS date_text,
       regexp_extract_all(payload, '(?s)<Valute(?:\s[^>]*)?>.*?</Valute>') AS entries
FROM rate_documents
WHERE regexp_full_match(payload,
    '(<\?xml[^>]*>)?\s*(<ValCurs[^>]*/>|<ValCurs[^>]*>'
    || '(\s*<Valute[^>]*>(\s*(<\w+>[^<]*</\w+>|<\w+/>))*\s*</Valute>)*\s*</ValCurs>)\s*')

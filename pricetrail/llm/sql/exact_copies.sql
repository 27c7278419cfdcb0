SELECT doc_id, first(doc_id) OVER claims AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size, row_number() OVER claims = 1 AS kept,
       sha256(content) AS text_sha256
FROM (SELECT doc_id, length(coalesce(text, '')) AS chars,
             regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
      FROM documents)
WINDOW claims AS (PARTITION BY content ORDER BY chars DESC, doc_id)

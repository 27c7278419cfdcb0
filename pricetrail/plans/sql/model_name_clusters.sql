-- DuckDB's levenshtein counts bytes, so one edit is spelt out on code points.
WITH RECURSIVE names AS MATERIALIZED (
    SELECT lower(trim(mark, ' ' || chr(160))) AS mark_key,
           lower(trim(model, ' ' || chr(160))) AS model_key, count(*) AS n_rows
    FROM snapshot_rows WHERE mark IS NOT NULL AND model IS NOT NULL GROUP BY ALL
), cuts AS (
    SELECT mark_key, a.model_key AS one, b.model_key AS other,
           unnest(range(greatest(length(a.model_key), length(b.model_key)))) AS head
    FROM names a JOIN names b USING (mark_key)
    WHERE least(length(one), length(other)) >= 5 AND abs(length(one) - length(other)) <= 1
      AND one <> other
), links AS MATERIALIZED (
    SELECT DISTINCT mark_key, one, other FROM cuts
    WHERE left(one, head) = left(other, head)
      AND (substr(one, head + 2) IN (substr(other, head + 1), substr(other, head + 2))
           OR substr(one, head + 1) = substr(other, head + 2))
), reached(mark_key, model_key, n_rows, member) AS (
    SELECT *, model_key FROM names
    UNION
    SELECT r.mark_key, model_key, n_rows, other
    FROM reached r JOIN links l ON l.mark_key = r.mark_key AND one = member
)
SELECT r.mark_key, r.model_key, r.n_rows,
       first(member ORDER BY m.n_rows DESC, member) AS usual_model, count(*) AS n_names
FROM reached r JOIN names m ON m.mark_key = r.mark_key AND m.model_key = member GROUP BY ALL

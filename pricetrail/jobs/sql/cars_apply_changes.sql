SELECT *, 'cars' AS origin, id AS origin_id
FROM {{jobs/update_by_key}} SEMI JOIN {{jobs/delete_by_key}} USING (id)
UNION ALL
SELECT (SELECT greatest(max(id), 0) FROM cars) + row_number() OVER (ORDER BY origin_id), *
FROM {{jobs/valid_inserts}}

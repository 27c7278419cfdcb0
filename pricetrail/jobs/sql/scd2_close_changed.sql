SELECT * REPLACE (TIMESTAMP '2024-06-10 23:00:00.123456' AS effective_to, false AS is_current)
FROM {{jobs/changed_keys_join}}

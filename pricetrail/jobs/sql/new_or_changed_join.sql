SELECT * EXCLUDE (effective_from, effective_to, is_current, load_ts) FROM {{jobs/scd2_open_versions}}

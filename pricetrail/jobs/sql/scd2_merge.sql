WITH closed AS MATERIALIZED ({{jobs/scd2_close_changed}} UNION ALL {{jobs/scd2_close_missing}})
SELECT * FROM fact_cars ANTI JOIN closed USING (sk)
UNION ALL SELECT * FROM closed
UNION ALL BY NAME {{jobs/keyed_new_versions}}

SELECT * FROM {{jobs/cars_apply_changes}}

SELECT *, 'cars-2024-06-10 23:00:00.123456.csv' AS snapshot_name FROM {{jobs/collected_at_stamp}}

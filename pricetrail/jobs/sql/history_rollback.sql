SELECT * REPLACE (if(effective_to > '2024-02-26 12:00:00', NULL, effective_to) AS effective_to,
                  if(effective_to > '2024-02-26 12:00:00', true, is_current) AS is_current),
       car_sk IN (SELECT car_sk FROM dim_cars WHERE last_modified <= '2024-02-26 12:00:00') AS in_dimension
FROM fact_cars WHERE effective_from <= '2024-02-26 12:00:00'

SELECT * FROM snapshot_files JOIN {{jobs/load_high_water_mark}} ON file_name < high_water_mark

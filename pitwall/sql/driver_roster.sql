SELECT DISTINCT series, season, driver_name, driver_nationality FROM mart_race_results

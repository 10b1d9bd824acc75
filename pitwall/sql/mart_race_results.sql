SELECT * FROM mart_race_results

SELECT * FROM mart_race_results WHERE points < 0

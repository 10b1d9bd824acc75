SELECT * FROM stg_race_results

SELECT * FROM race_results

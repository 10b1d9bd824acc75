SELECT model_name, column_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM (
    SELECT 'race_results_enriched' AS model_name, 'season' AS column_name, count(*) FILTER (WHERE season IS NULL) AS failures FROM race_results_enriched
    UNION ALL SELECT 'race_results_enriched', 'round_number', count(*) FILTER (WHERE round_number IS NULL) FROM race_results_enriched
    UNION ALL SELECT 'race_results_enriched', 'driver_code', count(*) FILTER (WHERE driver_code IS NULL) FROM race_results_enriched
    UNION ALL SELECT 'championship_progression', 'season', count(*) FILTER (WHERE season IS NULL) FROM championship_progression
    UNION ALL SELECT 'championship_progression', 'round_number', count(*) FILTER (WHERE round_number IS NULL) FROM championship_progression
    UNION ALL SELECT 'championship_progression', 'driver_code', count(*) FILTER (WHERE driver_code IS NULL) FROM championship_progression
    UNION ALL SELECT 'mart_race_results', 'season', count(*) FILTER (WHERE season IS NULL) FROM mart_race_results
    UNION ALL SELECT 'mart_race_results', 'round_number', count(*) FILTER (WHERE round_number IS NULL) FROM mart_race_results
    UNION ALL SELECT 'mart_race_results', 'driver_code', count(*) FILTER (WHERE driver_code IS NULL) FROM mart_race_results
    UNION ALL SELECT 'mart_race_results', 'finish_position', count(*) FILTER (WHERE finish_position IS NULL) FROM mart_race_results
    UNION ALL SELECT 'mart_race_results', 'points', count(*) FILTER (WHERE points IS NULL) FROM mart_race_results
    UNION ALL SELECT 'mart_driver_standings', 'season', count(*) FILTER (WHERE season IS NULL) FROM championship_progression
    UNION ALL SELECT 'mart_driver_standings', 'round_number', count(*) FILTER (WHERE round_number IS NULL) FROM championship_progression
    UNION ALL SELECT 'mart_driver_standings', 'driver_code', count(*) FILTER (WHERE driver_code IS NULL) FROM championship_progression
    UNION ALL SELECT 'mart_driver_standings', 'championship_position', count(*) FILTER (WHERE championship_position IS NULL) FROM championship_progression
    UNION ALL SELECT 'mart_driver_standings', 'cumulative_points', count(*) FILTER (WHERE cumulative_points IS NULL) FROM championship_progression
    UNION ALL SELECT 'mart_constructor_standings', 'season', count(*) FILTER (WHERE season IS NULL) FROM mart_constructor_standings
    UNION ALL SELECT 'mart_constructor_standings', 'round_number', count(*) FILTER (WHERE round_number IS NULL) FROM mart_constructor_standings
    UNION ALL SELECT 'mart_constructor_standings', 'constructor_id', count(*) FILTER (WHERE constructor_id IS NULL) FROM mart_constructor_standings
    UNION ALL SELECT 'mart_constructor_standings', 'championship_position', count(*) FILTER (WHERE championship_position IS NULL) FROM mart_constructor_standings
)

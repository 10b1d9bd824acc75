SELECT series, season, driver_name, round_number,
    CASE WHEN did_not_finish THEN 'retirement' ELSE 'finish' END AS outcome,
    CASE WHEN did_not_finish THEN CAST(21 AS BIGINT) ELSE finish_position END AS plotted_position
FROM mart_race_results WHERE driver_name IS NOT NULL AND did_not_finish IS NOT NULL

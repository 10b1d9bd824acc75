SELECT series, season, round_number, finish_position AS pos, driver_name, driver_nationality, team_name,
    grid_position AS grid, positions_gained, points, status, did_not_finish
FROM mart_race_results

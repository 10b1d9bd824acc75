SELECT series, season, driver_name, round_number, event_name, team_name, finish_position, grid_position,
    positions_gained, points, status, did_not_finish, is_podium, is_winner
FROM mart_race_results WHERE driver_name IS NOT NULL

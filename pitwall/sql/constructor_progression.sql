SELECT series, season, round_number, event_name, constructor_name, cumulative_points, championship_position,
    points_this_round
FROM mart_constructor_standings

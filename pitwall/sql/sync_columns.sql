SELECT series, season, round_number, event_name, event_date, driver_id, driver_code, driver_name,
    driver_nationality, championship_position, cumulative_points, cumulative_wins, points_this_round,
    CASE WHEN round_number > 3 THEN 'R' || CAST(round_number AS VARCHAR) END AS round_label
FROM championship_progression

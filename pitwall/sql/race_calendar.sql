SELECT DISTINCT series, season, round_number, event_name, circuit, country,
    'Round ' || CAST(round_number AS VARCHAR) || '  ·  ' || event_name AS round_label
FROM mart_race_results

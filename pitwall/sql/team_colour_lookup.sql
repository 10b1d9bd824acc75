SELECT m.series, m.season, m.round_number, m.driver_code, m.team_name, coalesce(p.colour, '#444') AS colour
FROM mart_race_results m LEFT JOIN team_palette p ON m.team_name = p.team_name

SELECT s.series, s.season, s.round_number, t.table_name
FROM schedule s
CROSS JOIN (VALUES ('race_results'), ('race_laps'), ('race_weather')) AS t(table_name)
WHERE NOT (
    (t.table_name = 'race_results' AND EXISTS (SELECT 1 FROM session_results r
        WHERE r.series = s.series AND r.season = s.season AND r.round_number = s.round_number))
    OR (t.table_name = 'race_laps' AND EXISTS (SELECT 1 FROM session_laps r
        WHERE r.series = s.series AND r.season = s.season AND r.round_number = s.round_number))
    OR (t.table_name = 'race_weather' AND EXISTS (SELECT 1 FROM session_weather r
        WHERE r.series = s.series AND r.season = s.season AND r.round_number = s.round_number))
)

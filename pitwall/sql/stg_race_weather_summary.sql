SELECT series, season, round_number, any_value(event_name) AS event_name, any_value(circuit) AS circuit,
    avg(air_temp_c) FILTER (NOT isnan(air_temp_c)) AS mean_air_temp_c,
    avg(track_temp_c) FILTER (NOT isnan(track_temp_c)) AS mean_track_temp_c,
    count(*) AS readings, count(*) FILTER (is_raining) AS rain_readings
FROM (SELECT series, season, round_number, event_name, circuit, time AS session_time_seconds,
    air_temp AS air_temp_c, track_temp AS track_temp_c, humidity AS humidity_pct, pressure AS pressure_mbar,
    wind_speed AS wind_speed_ms, wind_direction AS wind_direction_deg, rainfall AS is_raining
FROM race_weather)
GROUP BY series, season, round_number

SELECT series, season, round_number, event_name, circuit, time AS session_time_seconds,
    air_temp AS air_temp_c, track_temp AS track_temp_c, humidity AS humidity_pct, pressure AS pressure_mbar,
    wind_speed AS wind_speed_ms, wind_direction AS wind_direction_deg, rainfall AS is_raining
FROM race_weather

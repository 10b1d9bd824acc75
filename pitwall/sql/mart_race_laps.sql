WITH ends AS (
    SELECT l.*, coalesce(l.lap_start_ns + l.lap_time_ns, (
        SELECT any_value(n.lap_start_ns) FROM race_laps n WHERE (n.series, n.season, n.round_number, n.driver_number)
            = (l.series, l.season, l.round_number, l.driver_number) AND n.lap_number = l.lap_number + 1)) AS end_ns
    FROM race_laps l
),
ranked AS (
    SELECT *, CASE WHEN end_ns IS NOT NULL THEN rank() OVER (w ORDER BY end_ns NULLS LAST) END AS running_position,
        (end_ns - min(end_ns) OVER w) / 1e9 AS gap_to_leader
    FROM ends WINDOW w AS (PARTITION BY series, season, round_number, lap_number)
),
weather AS (SELECT series, season, round_number, event_name, circuit, time AS session_time_seconds,
    air_temp AS air_temp_c, track_temp AS track_temp_c, humidity AS humidity_pct, pressure AS pressure_mbar,
    wind_speed AS wind_speed_ms, wind_direction AS wind_direction_deg, rainfall AS is_raining
FROM race_weather)
SELECT l.series, l.season, l.round_number, l.event_name, l.circuit, l.driver_number, l.driver AS driver_code,
    r.driver_name, r.team_name, l.lap_number, l.stint, l.compound, l.tyre_life, l.lap_start_time, l.lap_time,
    l.end_ns / 1e9 AS lap_end, l.running_position, l.gap_to_leader, w.air_temp_c, w.track_temp_c, w.is_raining
FROM ranked l
LEFT JOIN stg_race_results r USING (series, season, round_number, driver_number)
ASOF LEFT JOIN weather w ON l.series = w.series AND l.season = w.season AND l.round_number = w.round_number
    AND l.lap_start_time >= w.session_time_seconds

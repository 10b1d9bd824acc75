WITH samples AS (
    SELECT DISTINCT * FROM (SELECT t.series, t.season, t.round_number, t.Driver AS driver, t.SessionTime / 1e9 AS session_time, l.lap_number,
    t.Speed AS speed, t.Throttle AS throttle, t.Brake AS brake, t.nGear AS n_gear, t.DRS AS drs
FROM car_telemetry t LEFT JOIN race_laps l
  ON t.series = l.series AND t.season = l.season AND t.round_number = l.round_number AND t.Driver = l.driver
 AND l.lap_time_ns IS NOT NULL AND t.SessionTime >= l.lap_start_ns AND t.SessionTime < l.lap_start_ns + l.lap_time_ns)
    WHERE lap_number IS NOT NULL AND NOT isnan(speed) AND NOT isnan(throttle)
),
moments AS (
    SELECT series, season, round_number, driver, lap_number, session_time, avg(speed) / 3.6 AS metres_per_second
    FROM samples GROUP BY ALL
),
steps AS (
    SELECT *, lead(session_time) OVER (PARTITION BY series, season, round_number, driver, lap_number
                                       ORDER BY session_time) - session_time AS seconds
    FROM moments
),
distances AS (
    SELECT series, season, round_number, driver, lap_number, coalesce(sum(metres_per_second * seconds), 0) AS distance_m
    FROM steps GROUP BY ALL
)
SELECT series, season, round_number, driver, lap_number, count(*) AS samples, max(speed) AS top_speed,
    min(speed) AS lowest_speed, avg(speed) AS mean_speed, avg(throttle) AS mean_throttle,
    avg(CAST(brake AS INTEGER)) AS brake_share, max(n_gear) AS top_gear, any_value(distance_m) AS distance_m
FROM samples JOIN distances USING (series, season, round_number, driver, lap_number)
GROUP BY ALL

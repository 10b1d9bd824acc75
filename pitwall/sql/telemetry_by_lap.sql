SELECT t.series, t.season, t.round_number, t.Driver AS driver, t.SessionTime / 1e9 AS session_time, l.lap_number,
    t.Speed AS speed, t.Throttle AS throttle, t.Brake AS brake, t.nGear AS n_gear, t.DRS AS drs
FROM car_telemetry t LEFT JOIN race_laps l
  ON t.series = l.series AND t.season = l.season AND t.round_number = l.round_number AND t.Driver = l.driver
 AND l.lap_time_ns IS NOT NULL AND t.SessionTime >= l.lap_start_ns AND t.SessionTime < l.lap_start_ns + l.lap_time_ns

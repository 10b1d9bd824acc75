SELECT t.series, t.season, t.round_number, t.Driver AS driver, f.lap_number, t.SessionTime / 1e9 AS session_time,
    t.SessionTime / 1e9 - f.lap_start_time AS time_in_lap, t.Speed AS speed, t.Throttle AS throttle,
    t.Brake AS brake, t.nGear AS n_gear, t.DRS AS drs
FROM car_telemetry t JOIN fastest_laps f
  ON t.series = f.series AND t.season = f.season AND t.round_number = f.round_number AND t.Driver = f.driver
 AND t.SessionTime >= f.lap_start_ns AND t.SessionTime < f.lap_start_ns + f.lap_time_ns

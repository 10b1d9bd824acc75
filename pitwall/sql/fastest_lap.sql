SELECT series, season, round_number, driver, driver_number, lap_number, lap_time, lap_start_time FROM fastest_laps

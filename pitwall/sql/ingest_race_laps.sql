SELECT * EXCLUDE (lap_start_ns, lap_time_ns) FROM race_laps

SELECT series, season, round_number, driver, lap_number, lap_time, compound, tyre_life, speed_fl FROM (
    SELECT *, row_number() OVER (PARTITION BY series, season, round_number, driver
        ORDER BY lap_number, driver_number) AS rn
    FROM race_laps WHERE driver IS NOT NULL
) WHERE rn <= 5

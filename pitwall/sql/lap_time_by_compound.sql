SELECT series, season, round_number, compound, count(*) AS laps, median(lap_time) AS median_lap_time
FROM race_laps GROUP BY series, season, round_number, compound

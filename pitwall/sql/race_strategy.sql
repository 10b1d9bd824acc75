WITH bounds AS (
    SELECT series, season, round_number, driver_number, driver, stint, min(lap_number) AS first_lap,
        max(lap_number) AS last_lap, count(*) AS laps
    FROM race_laps GROUP BY ALL
),
compounds AS (
    SELECT *, row_number() OVER (PARTITION BY series, season, round_number, driver_number, driver, stint
                                 ORDER BY n DESC, compound) AS place
    FROM (SELECT series, season, round_number, driver_number, driver, stint, compound, count(*) AS n
          FROM race_laps WHERE compound IS NOT NULL GROUP BY ALL)
)
SELECT b.*, any_value(c.compound) AS compound, median(l.lap_time) AS median_lap_time,
    CASE WHEN count(l.lap_time) > 1 THEN round(regr_slope(l.lap_time, l.lap_number), 6) END AS fade_per_lap
FROM bounds b
LEFT JOIN compounds c ON c.place = 1 AND (b.series, b.season, b.round_number, b.driver_number, b.stint)
    = (c.series, c.season, c.round_number, c.driver_number, c.stint) AND b.driver IS NOT DISTINCT FROM c.driver
LEFT JOIN race_laps l ON (b.series, b.season, b.round_number, b.driver_number, b.stint)
    = (l.series, l.season, l.round_number, l.driver_number, l.stint) AND b.driver IS NOT DISTINCT FROM l.driver
    AND l.lap_number > b.first_lap AND l.lap_number < b.last_lap AND l.lap_time IS NOT NULL
GROUP BY ALL

WITH ends AS (
    SELECT l.*, coalesce(l.lap_start_ns + l.lap_time_ns, (
        SELECT any_value(n.lap_start_ns) FROM race_laps n WHERE (n.series, n.season, n.round_number, n.driver_number)
            = (l.series, l.season, l.round_number, l.driver_number) AND n.lap_number = l.lap_number + 1)) AS end_ns
    FROM race_laps l
),
placed AS (
    SELECT series, season, round_number, driver_number, lap_number, row_number() OVER w AS place,
        lag(driver_number) OVER w AS ahead_number, end_ns - lag(end_ns) OVER w AS gap
    FROM ends WHERE end_ns IS NOT NULL
    WINDOW w AS (PARTITION BY series, season, round_number, lap_number ORDER BY end_ns, driver_number)
),
close_laps AS (SELECT * FROM placed WHERE gap <= 1000000000),
firsts AS (
    SELECT * FROM close_laps c WHERE NOT EXISTS (
        SELECT 1 FROM close_laps p WHERE (p.series, p.season, p.round_number, p.driver_number, p.ahead_number)
            = (c.series, c.season, c.round_number, c.driver_number, c.ahead_number) AND p.lap_number = c.lap_number - 1)
),
runs AS (
    SELECT c.series, c.season, c.round_number, c.driver_number, c.ahead_number, max(f.lap_number) AS first_lap, c.lap_number, any_value(c.gap) AS gap
    FROM close_laps c JOIN firsts f ON (f.series, f.season, f.round_number, f.driver_number, f.ahead_number)
        = (c.series, c.season, c.round_number, c.driver_number, c.ahead_number) AND f.lap_number <= c.lap_number
    GROUP BY c.series, c.season, c.round_number, c.driver_number, c.ahead_number, c.lap_number
),
found AS (
    SELECT series, season, round_number, driver_number, ahead_number, first_lap, max(lap_number) AS last_lap, count(*) AS laps, min(gap) / 1e9 AS closest_gap
    FROM runs GROUP BY ALL HAVING count(*) >= 2
)
SELECT f.*, a.place < b.place AS passed
FROM found f
LEFT JOIN placed a ON (a.series, a.season, a.round_number, a.driver_number, a.lap_number) = (f.series, f.season, f.round_number, f.driver_number, f.last_lap + 1)
LEFT JOIN placed b ON (b.series, b.season, b.round_number, b.driver_number, b.lap_number) = (f.series, f.season, f.round_number, f.ahead_number, f.last_lap + 1)

WITH ends AS (
    SELECT l.*, coalesce(l.lap_start_ns + l.lap_time_ns, (
        SELECT any_value(n.lap_start_ns) FROM race_laps n WHERE (n.series, n.season, n.round_number, n.driver_number)
            = (l.series, l.season, l.round_number, l.driver_number) AND n.lap_number = l.lap_number + 1)) AS end_ns
    FROM race_laps l
),
cars AS (
    SELECT l.series, l.season, l.round_number, l.lap_number, l.driver_number, p.end_ns AS before, l.end_ns,
        l.stint != p.stint OR coalesce(l.stint != n.stint, false) AS pits
    FROM ends l
    JOIN ends p ON (p.series, p.season, p.round_number, p.driver_number, p.lap_number) = (l.series, l.season, l.round_number, l.driver_number, l.lap_number - 1)
    LEFT JOIN ends n ON (n.series, n.season, n.round_number, n.driver_number, n.lap_number) = (l.series, l.season, l.round_number, l.driver_number, l.lap_number + 1)
    WHERE l.end_ns IS NOT NULL AND p.end_ns IS NOT NULL
)
SELECT x.series, x.season, x.round_number, x.lap_number, count(DISTINCT x.driver_number) AS drivers,
    count(*) FILTER (x.before < y.before AND x.end_ns > y.end_ns) AS order_changes,
    count(*) FILTER (x.before < y.before AND x.end_ns > y.end_ns AND (x.pits OR y.pits)) AS pit_changes
FROM cars x JOIN cars y USING (series, season, round_number, lap_number)
GROUP BY ALL

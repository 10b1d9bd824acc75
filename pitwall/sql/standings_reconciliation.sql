WITH sums AS (
    SELECT s.*, (SELECT sum(points) FROM stg_race_results r WHERE r.series = s.series AND r.season = s.season
                 AND r.driver_code = s.driver_code AND r.round_number <= s.round_number) AS results_points
    FROM (
        SELECT series, season, round_number, driver_code, driver_id, cumulative_points, true AS published
        FROM stg_driver_standings
        UNION ALL
        SELECT DISTINCT series, season, round_number, driver_code, NULL, NULL, false FROM stg_race_results r
        WHERE NOT EXISTS (SELECT 1 FROM stg_driver_standings d WHERE d.series = r.series AND d.season = r.season
                          AND d.round_number = r.round_number AND d.driver_code = r.driver_code)
    ) s
)
SELECT series, season, round_number, driver_code, driver_id, cumulative_points, results_points,
    (SELECT count(*) FROM schedule c WHERE c.series = s.series AND c.season = s.season AND c.round_number <= s.round_number
        AND NOT EXISTS (SELECT 1 FROM stg_race_results r WHERE r.series = c.series AND r.season = c.season
                        AND r.round_number = c.round_number)) AS missing_rounds,
    CASE WHEN NOT published THEN 'no_standings' WHEN results_points IS NULL THEN 'no_results'
         WHEN abs(cumulative_points - results_points) < 0.01 THEN 'equal' ELSE 'different' END AS outcome
FROM sums s

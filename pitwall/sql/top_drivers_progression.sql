SELECT p.series, p.season, p.round_number, p.driver_name, p.cumulative_points, p.championship_position
FROM championship_progression p
WHERE EXISTS (
    SELECT 1 FROM (
        SELECT *, row_number() OVER (PARTITION BY series, season
            ORDER BY pos ASC NULLS FIRST, driver_name ASC NULLS LAST, driver_code ASC NULLS LAST) AS rn
        FROM final_driver_standings
    ) t WHERE t.rn <= 5 AND t.series = p.series AND t.season = p.season AND t.driver_name = p.driver_name
)

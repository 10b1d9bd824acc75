SELECT kind, series, season, pos, name, points_whole,
    CASE WHEN leader IS NULL OR leader = 0 THEN NULL
         ELSE CAST(round_even(CAST(points_whole AS DECIMAL(38, 10)) * 100 / leader, 1) AS DOUBLE) END AS pct,
    CASE WHEN pos <= 3 THEN pos END AS medal
FROM (
    SELECT *, max(points_whole) OVER (PARTITION BY kind, series, season) AS leader FROM (
        SELECT 'driver' AS kind, series, season, pos, driver_name AS name, CAST(trunc(points) AS BIGINT) AS points_whole
        FROM final_driver_standings
        UNION ALL
        SELECT 'team', series, season, pos, constructor_name, CAST(trunc(points) AS BIGINT)
        FROM final_constructor_standings
    )
)

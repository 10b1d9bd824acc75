SELECT series, season, driver_name,
    CAST(count(*) FILTER (WHERE is_winner) AS BIGINT) AS wins,
    CAST(count(*) FILTER (WHERE is_podium) AS BIGINT) AS podiums,
    CAST(trunc(sum(points)) AS BIGINT) AS points_whole,
    CAST(count(*) FILTER (WHERE did_not_finish) AS BIGINT) AS retirements,
    CAST(round_even(CAST(sum(finish_position) FILTER (WHERE did_not_finish = false AND finish_position IS NOT NULL) AS DECIMAL(38, 10))
        / count(*) FILTER (WHERE did_not_finish = false AND finish_position IS NOT NULL), 1) AS DOUBLE) AS mean_finish
FROM mart_race_results WHERE driver_name IS NOT NULL
GROUP BY series, season, driver_name

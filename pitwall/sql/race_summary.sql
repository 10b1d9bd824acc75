SELECT series, season, round_number,
    CAST(count(*) FILTER (WHERE did_not_finish) AS BIGINT) AS retirements,
    CAST(trunc(sum(points)) AS BIGINT) AS total_points
FROM mart_race_results GROUP BY series, season, round_number

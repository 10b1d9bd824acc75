SELECT series, season, round_number, championship_position, driver_code, cumulative_points, cumulative_wins FROM (
    SELECT *, row_number() OVER (PARTITION BY series, season
        ORDER BY championship_position ASC NULLS FIRST, driver_code ASC NULLS LAST, driver_id ASC NULLS LAST) AS rn
    FROM stg_driver_standings WHERE round_number = 1
) WHERE rn <= 5

SELECT series, season, pos, driver_name, driver_code, points, wins FROM (
    SELECT *, row_number() OVER (PARTITION BY series, season
        ORDER BY pos ASC NULLS FIRST, driver_name ASC NULLS LAST, driver_code ASC NULLS LAST) AS rn
    FROM final_driver_standings
) WHERE rn <= 5

SELECT series, season, pos AS place, driver_name, driver_code, points, wins FROM (
    SELECT *, row_number() OVER (PARTITION BY series, season, pos
        ORDER BY driver_name ASC NULLS LAST, driver_code ASC NULLS LAST) AS rn
    FROM final_driver_standings WHERE pos IN (1, 2, 3)
) WHERE rn = 1

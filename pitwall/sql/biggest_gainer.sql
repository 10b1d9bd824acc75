SELECT series, season, round_number, driver_name, driver_code, team_name, positions_gained FROM (
    SELECT *, row_number() OVER (PARTITION BY series, season, round_number
        ORDER BY positions_gained DESC NULLS LAST, driver_name ASC NULLS LAST, driver_code ASC NULLS LAST) AS rn
    FROM mart_race_results
) WHERE rn = 1

SELECT series, season, driver_name,
    team_name AS primary_team,
    CASE WHEN team_name IS NULL THEN CAST(0 AS BIGINT) ELSE n END AS races
FROM (
    SELECT *, row_number() OVER (PARTITION BY series, season, driver_name
        ORDER BY team_name IS NULL, n DESC, team_name) AS rn
    FROM (SELECT series, season, driver_name, team_name, CAST(count(*) AS BIGINT) AS n
          FROM mart_race_results WHERE driver_name IS NOT NULL GROUP BY ALL)
) WHERE rn = 1

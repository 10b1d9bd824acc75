SELECT series, season, driver_name, wins FROM (
    SELECT *, row_number() OVER (PARTITION BY series, season ORDER BY wins DESC, driver_name ASC NULLS LAST) AS rn
    FROM (SELECT series, season, driver_name, CAST(count(*) FILTER (WHERE is_winner) AS BIGINT) AS wins
          FROM mart_race_results GROUP BY ALL)
    WHERE wins > 0
) WHERE rn = 1

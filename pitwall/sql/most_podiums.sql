SELECT series, season, driver_name, podiums FROM (
    SELECT *, row_number() OVER (PARTITION BY series, season ORDER BY podiums DESC, driver_name ASC NULLS LAST) AS rn
    FROM (SELECT series, season, driver_name, CAST(count(*) FILTER (WHERE is_podium) AS BIGINT) AS podiums
          FROM mart_race_results GROUP BY ALL)
    WHERE podiums > 0
) WHERE rn = 1

SELECT series, season, CAST(rn AS BIGINT) AS place, constructor_name, constructor_nationality,
    CAST(trunc(points) AS BIGINT) AS points_whole
FROM (
    SELECT *, row_number() OVER (PARTITION BY series, season ORDER BY pos ASC NULLS FIRST, constructor_name ASC NULLS LAST) AS rn,
        count(*) OVER (PARTITION BY series, season) AS n
    FROM final_constructor_standings
) WHERE rn <= 3 AND n >= 3

SELECT series, season,
    max(CASE WHEN rn = 1 THEN constructor_name END) AS champion,
    max(CASE WHEN rn = 1 THEN CAST(trunc(points) AS BIGINT) END) AS champion_points,
    max(CASE WHEN rn = 2 THEN constructor_name END) AS runner_up,
    max(CASE WHEN rn = 2 THEN CAST(trunc(points) AS BIGINT) END) AS runner_up_points,
    CASE WHEN count(*) FILTER (WHERE rn = 2) > 0
         THEN max(CASE WHEN rn = 1 THEN CAST(trunc(points) AS BIGINT) END)
              - max(CASE WHEN rn = 2 THEN CAST(trunc(points) AS BIGINT) END)
         ELSE 0 END AS margin
FROM (
    SELECT *, row_number() OVER (PARTITION BY series, season ORDER BY pos ASC NULLS FIRST, constructor_name ASC NULLS LAST) AS rn
    FROM final_constructor_standings
) WHERE rn <= 2
GROUP BY series, season

WITH finishers AS (
    SELECT *, row_number() OVER (PARTITION BY series, season, round_number
            ORDER BY finish_position ASC NULLS FIRST, driver_name ASC NULLS LAST, driver_code ASC NULLS LAST) AS k,
        count(*) OVER (PARTITION BY series, season, round_number) AS n
    FROM mart_race_results WHERE did_not_finish = false
),
candidates AS (
    SELECT f.*, CAST(s.slot AS BIGINT) AS slot, f.finish_position = s.slot AS exact
    FROM finishers f CROSS JOIN (VALUES (1), (2), (3)) AS s(slot)
    WHERE f.n >= 3 AND (f.finish_position = s.slot OR (s.slot > 1 AND f.k = s.slot))
)
SELECT series, season, round_number, slot, driver_name, team_name, CAST(trunc(points) AS BIGINT) AS points_whole
FROM (
    SELECT *, row_number() OVER (PARTITION BY series, season, round_number, slot ORDER BY exact DESC, k) AS rn
    FROM candidates
) WHERE rn = 1

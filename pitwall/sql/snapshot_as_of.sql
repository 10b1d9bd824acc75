WITH runs AS (
    SELECT DISTINCT CAST(CAST(fetched_at AS DATE) AS TIMESTAMP) + INTERVAL '1 day' - INTERVAL '1 microsecond' AS t
    FROM accepted WHERE endpoint = 'driverstandings'
),
docs_at_run AS (
    SELECT r.t, d.series, d.season, d.round_number,
        arg_max(d.payload, (d.fetched_at, d.response_id)) AS payload
    FROM runs r JOIN accepted d ON d.fetched_at <= r.t
    WHERE d.endpoint = 'driverstandings' AND d.round_number IS NOT NULL
    GROUP BY r.t, d.series, d.season, d.round_number
),
source_at_run AS (
    SELECT t, series, season, round_number,
        json_extract_string(i, '$.Driver.driverId') AS driver_id,
        json_extract_string(i, '$.Driver.code') AS driver_code,
        CASE WHEN regexp_full_match(coalesce(json_extract_string(i, '$.position'), '0'), '\s*[+-]?[0-9]+\s*')
             THEN CAST(trim(coalesce(json_extract_string(i, '$.position'), '0')) AS BIGINT) END AS championship_position,
        TRY_CAST(coalesce(json_extract_string(i, '$.points'), '0') AS DOUBLE) AS cumulative_points,
        CASE WHEN regexp_full_match(coalesce(json_extract_string(i, '$.wins'), '0'), '\s*[+-]?[0-9]+\s*')
             THEN CAST(trim(coalesce(json_extract_string(i, '$.wins'), '0')) AS BIGINT) END AS cumulative_wins
    FROM (SELECT t, series, season, round_number,
                 unnest(json_extract(payload, '$.MRData.StandingsTable.StandingsLists[0].DriverStandings[*]')) AS i
          FROM docs_at_run)
),
kept AS (
    SELECT * FROM (
        SELECT *, count(*) OVER (PARTITION BY t, series, season, round_number, driver_code) AS n
        FROM source_at_run
    ) WHERE n = 1
),
changes AS (
    SELECT *,
        lag(t) OVER w IS NULL
        OR championship_position IS DISTINCT FROM lag(championship_position) OVER w
        OR cumulative_points IS DISTINCT FROM lag(cumulative_points) OVER w
        OR cumulative_wins IS DISTINCT FROM lag(cumulative_wins) OVER w AS starts
    FROM kept
    WINDOW w AS (PARTITION BY series, season, round_number, driver_code ORDER BY t)
),
history AS (
    SELECT series, season, round_number, driver_id, driver_code, championship_position, cumulative_points,
        cumulative_wins,
        md5(concat_ws('|', series, CAST(season AS VARCHAR), CAST(round_number AS VARCHAR), coalesce(driver_code, '\N'),
            strftime(t, '%Y-%m-%d %H:%M:%S.%f'))) AS scd_id,
        t AS updated_at, t AS valid_from,
        lead(t) OVER (PARTITION BY series, season, round_number, driver_code ORDER BY t) AS valid_to
    FROM changes WHERE starts
)
SELECT * FROM history
WHERE valid_from <= TIMESTAMP '2025-03-20 00:00:00'
  AND (valid_to IS NULL OR TIMESTAMP '2025-03-20 00:00:00' < valid_to)

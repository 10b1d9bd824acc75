-- Shared definitions of the landed, staged and modelled tables, as DuckDB CTEs.
classified AS (
    SELECT *,
        CASE
            WHEN http_status IS DISTINCT FROM 200 THEN 'http_status'
            WHEN NOT coalesce(json_valid(payload), false) OR json_type(payload::JSON) <> 'OBJECT' THEN 'invalid_json'
            WHEN coalesce(json_type(payload::JSON, '$.MRData'), 'NULL') <> 'OBJECT' THEN 'no_mrdata'
        END AS reason
    FROM api_responses
),
accepted AS (SELECT * EXCLUDE (reason) FROM classified WHERE reason IS NULL),
season_docs AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY series, season, endpoint ORDER BY fetched_at DESC, response_id DESC) AS rn
        FROM accepted
    ) WHERE rn = 1
),
round_docs AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY series, season, round_number, endpoint ORDER BY fetched_at DESC, response_id DESC) AS rn
        FROM accepted WHERE round_number IS NOT NULL
    ) WHERE rn = 1
),
drivers AS (
    SELECT series, season,
        json_extract_string(i, '$.driverId') AS driver_id,
        json_extract_string(i, '$.code') AS driver_code,
        json_extract_string(i, '$.permanentNumber') AS permanent_number,
        json_extract_string(i, '$.givenName') AS given_name,
        json_extract_string(i, '$.familyName') AS family_name,
        CASE WHEN json_extract_string(i, '$.givenName') IS NULL AND json_extract_string(i, '$.familyName') IS NULL THEN NULL
             ELSE concat_ws(' ', json_extract_string(i, '$.givenName'), json_extract_string(i, '$.familyName')) END AS full_name,
        json_extract_string(i, '$.dateOfBirth') AS date_of_birth,
        json_extract_string(i, '$.nationality') AS nationality,
        json_extract_string(i, '$.url') AS wikipedia_url
    FROM (SELECT series, season, unnest(json_extract(payload, '$.MRData.DriverTable.Drivers[*]')) AS i
          FROM season_docs WHERE endpoint = 'drivers')
),
constructors AS (
    SELECT series, season,
        json_extract_string(i, '$.constructorId') AS constructor_id,
        json_extract_string(i, '$.name') AS name,
        json_extract_string(i, '$.nationality') AS nationality,
        json_extract_string(i, '$.url') AS wikipedia_url
    FROM (SELECT series, season, unnest(json_extract(payload, '$.MRData.ConstructorTable.Constructors[*]')) AS i
          FROM season_docs WHERE endpoint = 'constructors')
),
driver_standings AS (
    SELECT series, season, round_number,
        json_extract_string(i, '$.Driver.driverId') AS driver_id,
        json_extract_string(i, '$.Driver.code') AS driver_code,
        CASE WHEN regexp_full_match(coalesce(json_extract_string(i, '$.position'), '0'), '\s*[+-]?[0-9]+\s*')
             THEN CAST(trim(coalesce(json_extract_string(i, '$.position'), '0')) AS BIGINT) END AS position,
        TRY_CAST(coalesce(json_extract_string(i, '$.points'), '0') AS DOUBLE) AS points,
        CASE WHEN regexp_full_match(coalesce(json_extract_string(i, '$.wins'), '0'), '\s*[+-]?[0-9]+\s*')
             THEN CAST(trim(coalesce(json_extract_string(i, '$.wins'), '0')) AS BIGINT) END AS wins
    FROM (SELECT series, season, round_number,
                 unnest(json_extract(payload, '$.MRData.StandingsTable.StandingsLists[0].DriverStandings[*]')) AS i
          FROM round_docs WHERE endpoint = 'driverstandings')
),
constructor_standings AS (
    SELECT series, season, round_number,
        json_extract_string(i, '$.Constructor.constructorId') AS constructor_id,
        json_extract_string(i, '$.Constructor.name') AS constructor_name,
        CASE WHEN regexp_full_match(coalesce(json_extract_string(i, '$.position'), '0'), '\s*[+-]?[0-9]+\s*')
             THEN CAST(trim(coalesce(json_extract_string(i, '$.position'), '0')) AS BIGINT) END AS position,
        TRY_CAST(coalesce(json_extract_string(i, '$.points'), '0') AS DOUBLE) AS points,
        CASE WHEN regexp_full_match(coalesce(json_extract_string(i, '$.wins'), '0'), '\s*[+-]?[0-9]+\s*')
             THEN CAST(trim(coalesce(json_extract_string(i, '$.wins'), '0')) AS BIGINT) END AS wins
    FROM (SELECT series, season, round_number,
                 unnest(json_extract(payload, '$.MRData.StandingsTable.StandingsLists[0].ConstructorStandings[*]')) AS i
          FROM round_docs WHERE endpoint = 'constructorstandings')
),
schedule AS (
    SELECT series, season, RoundNumber AS round_number, EventName AS event_name,
        strftime(EventDate, '%Y-%m-%d %H:%M:%S') AS event_date, Location AS circuit, Country AS country,
        EventFormat AS event_format
    FROM session_schedule
    WHERE EventFormat IS NULL OR EventFormat NOT IN ('testing', 'unknown')
),
results_current AS (
    SELECT DISTINCT r.* FROM session_results r
    JOIN (SELECT series, season, round_number, max(landed_at) AS m FROM session_results GROUP BY ALL) x
      ON r.series = x.series AND r.season = x.season AND r.round_number = x.round_number AND r.landed_at = x.m
),
race_results AS (
    SELECT r.series, r.season, r.round_number, s.event_name, s.event_date, s.circuit, s.country,
        DriverNumber AS driver_number, Abbreviation AS abbreviation, FirstName AS first_name, LastName AS last_name,
        FullName AS full_name, TeamName AS team_name, TeamColor AS team_color, CountryCode AS country_code,
        Position AS position, ClassifiedPosition AS classified_position, GridPosition AS grid_position,
        "Time" / 1e9 AS time, Status AS status, Points AS points, landed_at
    FROM results_current r JOIN schedule s USING (series, season, round_number)
),
stg_race_results AS (
    SELECT series, season, round_number, event_name, event_date, circuit, country, driver_number,
        abbreviation AS driver_code, full_name AS driver_name, team_name,
        TRY_CAST(round(position) AS BIGINT) AS finish_position,
        TRY_CAST(round(grid_position) AS BIGINT) AS grid_position,
        points, status
    FROM race_results
),
stg_drivers AS (
    SELECT series, season, driver_id, driver_code,
        CASE WHEN regexp_full_match(permanent_number, '\s*[+-]?[0-9]+\s*') THEN CAST(trim(permanent_number) AS BIGINT) END AS permanent_number,
        given_name, family_name, full_name,
        CASE WHEN regexp_full_match(date_of_birth, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date_of_birth AS DATE) END AS date_of_birth,
        nationality
    FROM drivers
),
stg_constructors AS (
    SELECT series, season, constructor_id, name AS constructor_name, nationality FROM constructors
),
stg_driver_standings AS (
    SELECT series, season, round_number, driver_id, driver_code, position AS championship_position,
        points AS cumulative_points, wins AS cumulative_wins
    FROM driver_standings
),
stg_constructor_standings AS (
    SELECT series, season, round_number, constructor_id, constructor_name, position AS championship_position,
        points AS cumulative_points, wins AS cumulative_wins
    FROM constructor_standings
),
race_meta AS (
    SELECT series, season, round_number, event_name, event_date FROM (
        SELECT *, row_number() OVER (PARTITION BY series, season, round_number ORDER BY finish_position ASC NULLS FIRST) AS rn
        FROM stg_race_results
    ) WHERE rn = 1
),
race_results_enriched AS (
    SELECT r.series, r.season, r.round_number, r.event_name, r.event_date, r.circuit, r.country, r.driver_number,
        r.driver_code, r.driver_name, d.nationality AS driver_nationality, d.date_of_birth, r.team_name,
        r.finish_position, r.grid_position, r.finish_position - r.grid_position AS positions_gained,
        r.points, r.status, r.status <> 'Finished' AS did_not_finish
    FROM stg_race_results r
    LEFT JOIN stg_drivers d ON r.series = d.series AND r.season = d.season AND r.driver_code = d.driver_code
),
mart_race_results AS (
    SELECT series, season, round_number, event_name, event_date, circuit, country, driver_code, driver_name,
        driver_nationality, team_name, finish_position, grid_position, positions_gained, points, status,
        did_not_finish, finish_position <= 3 AS is_podium, finish_position = 1 AS is_winner
    FROM race_results_enriched
),
championship_progression AS (
    SELECT s.series, s.season, s.round_number, m.event_name, m.event_date, s.driver_id, s.driver_code,
        d.full_name AS driver_name, d.nationality AS driver_nationality, s.championship_position,
        s.cumulative_points, s.cumulative_wins,
        lag(s.championship_position) OVER w AS prev_championship_position,
        s.cumulative_points - lag(s.cumulative_points) OVER w AS points_this_round
    FROM stg_driver_standings s
    LEFT JOIN stg_drivers d ON s.series = d.series AND s.season = d.season AND s.driver_code = d.driver_code
    LEFT JOIN race_meta m ON s.series = m.series AND s.season = m.season AND s.round_number = m.round_number
    WINDOW w AS (PARTITION BY s.series, s.season, s.driver_code ORDER BY s.round_number)
),
mart_constructor_standings AS (
    SELECT s.series, s.season, s.round_number, m.event_name, m.event_date, s.constructor_id, s.constructor_name,
        c.nationality AS constructor_nationality, s.championship_position, s.cumulative_points, s.cumulative_wins,
        s.cumulative_points - lag(s.cumulative_points) OVER (
            PARTITION BY s.series, s.season, s.constructor_id ORDER BY s.round_number) AS points_this_round
    FROM stg_constructor_standings s
    LEFT JOIN stg_constructors c ON s.series = c.series AND s.season = c.season AND s.constructor_id = c.constructor_id
    LEFT JOIN race_meta m ON s.series = m.series AND s.season = m.season AND s.round_number = m.round_number
),
final_driver_standings AS (
    SELECT series, season, championship_position AS pos, driver_name, driver_nationality, driver_code,
        cumulative_points AS points, cumulative_wins AS wins
    FROM championship_progression p
    WHERE round_number = (SELECT max(round_number) FROM championship_progression q
                          WHERE q.series = p.series AND q.season = p.season)
),
final_constructor_standings AS (
    SELECT series, season, championship_position AS pos, constructor_name, constructor_nationality,
        cumulative_points AS points, cumulative_wins AS wins
    FROM mart_constructor_standings p
    WHERE round_number = (SELECT max(round_number) FROM mart_constructor_standings q
                          WHERE q.series = p.series AND q.season = p.season)
),
weather_current AS (
    SELECT DISTINCT w.* FROM session_weather w
    JOIN (SELECT series, season, round_number, max(landed_at) AS m FROM session_weather GROUP BY ALL) x
      ON w.series = x.series AND w.season = x.season AND w.round_number = x.round_number AND w.landed_at = x.m
),
race_weather AS (
    SELECT w.series, w.season, w.round_number, s.event_name, s.circuit, "Time" / 1e9 AS time,
        AirTemp AS air_temp, TrackTemp AS track_temp, Humidity AS humidity, Pressure AS pressure,
        WindSpeed AS wind_speed, WindDirection AS wind_direction, Rainfall AS rainfall, landed_at
    FROM weather_current w JOIN schedule s USING (series, season, round_number)
),
laps_current AS (
    SELECT DISTINCT l.* FROM session_laps l
    JOIN (SELECT series, season, round_number, max(landed_at) AS m FROM session_laps GROUP BY ALL) x
      ON l.series = x.series AND l.season = x.season AND l.round_number = x.round_number AND l.landed_at = x.m
),
race_laps AS (
    SELECT l.series, l.season, l.round_number, s.event_name, s.circuit,
        Driver AS driver, DriverNumber AS driver_number, LapNumber AS lap_number, LapTime / 1e9 AS lap_time,
        Sector1Time / 1e9 AS sector1_time, Sector2Time / 1e9 AS sector2_time, Sector3Time / 1e9 AS sector3_time,
        Stint AS stint, Compound AS compound, TyreLife AS tyre_life, SpeedFL AS speed_fl,
        IsPersonalBest AS is_personal_best, Deleted AS deleted, LapStartTime / 1e9 AS lap_start_time,
        strftime(LapStartDate, '%Y-%m-%d %H:%M:%S')
            || CASE WHEN epoch_us(LapStartDate) % 1000000 = 0 THEN ''
                    ELSE '.' || rtrim(lpad(CAST(epoch_us(LapStartDate) % 1000000 AS VARCHAR), 6, '0'), '0') END
            AS lap_start_date,
        landed_at,
        LapStartTime AS lap_start_ns, LapTime AS lap_time_ns
    FROM laps_current l JOIN schedule s USING (series, season, round_number)
),
fastest_laps AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY series, season, round_number
            ORDER BY lap_time, driver NULLS LAST, lap_number) AS rn
        FROM race_laps WHERE lap_time IS NOT NULL AND is_personal_best
    ) WHERE rn = 1
)

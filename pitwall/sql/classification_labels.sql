SELECT series, season, round_number, driver_code, driver_name,
    CASE WHEN did_not_finish THEN 'DNF' ELSE CAST(finish_position AS VARCHAR) END AS position_label,
    CASE WHEN did_not_finish IS NOT TRUE AND finish_position <= 3 THEN finish_position END AS medal,
    coalesce(positions_gained, 0) AS gain,
    CASE WHEN coalesce(positions_gained, 0) > 0 THEN 'up' WHEN coalesce(positions_gained, 0) < 0 THEN 'down' ELSE 'none' END AS gain_direction,
    coalesce(status = 'Finished', false) AS finished_status,
    CASE WHEN did_not_finish IS NOT TRUE THEN CAST(trunc(points) AS BIGINT) END AS points_whole
FROM mart_race_results

SELECT DISTINCT response_id, series, season, round_number, endpoint, http_status, fetched_at, reason
FROM classified WHERE reason IS NOT NULL

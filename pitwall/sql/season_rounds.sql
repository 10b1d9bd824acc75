SELECT series, season, CAST(r AS BIGINT) AS round_number
FROM (
    SELECT series, season,
        CASE WHEN regexp_full_match(json_extract_string(payload, '$.MRData.total'), '\s*[+-]?[0-9]+\s*')
             THEN CAST(trim(json_extract_string(payload, '$.MRData.total')) AS BIGINT) END AS n
    FROM season_docs WHERE endpoint = 'races'
) , range(1, greatest(coalesce(n, 0), 0) + 1) AS t(r)
WHERE n > 0

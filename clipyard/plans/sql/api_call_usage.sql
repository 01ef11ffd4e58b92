WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY endpoint, request_id, page_token, status, body
                                 ORDER BY fetched_at) AS sighting
    FROM (SELECT DISTINCT * FROM api_responses)
)
SELECT endpoint, fetched_at::DATE AS fetch_day, count(*) AS calls,
       count(*) FILTER (status IS DISTINCT FROM 200) AS failed,
       count(*) FILTER (status = 200 AND sighting > 1) AS unchanged,
       (failed + unchanged) / calls AS wasted_share
FROM numbered
GROUP BY endpoint, fetch_day

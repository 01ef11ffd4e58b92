WITH fetches AS (
    SELECT *, status IS DISTINCT FROM 200 AS failed,
           count(*) FILTER (status = 200) OVER (
               PARTITION BY endpoint, request_id, page_token
               ORDER BY fetched_at DESC, response_id DESC) AS successes_to_come
    FROM (SELECT DISTINCT * FROM api_responses)
)
SELECT first(response_id ORDER BY fetched_at, response_id) AS first_response_id,
       endpoint, request_id, page_token, min(fetched_at) AS started_at,
       count(*) FILTER (failed) AS failures, min(fetched_at) FILTER (NOT failed) AS recovered_at
FROM fetches
GROUP BY endpoint, request_id, page_token, successes_to_come
HAVING bool_or(failed)

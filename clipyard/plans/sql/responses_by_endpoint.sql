-- What a harvest holds for each endpoint, and how many different ids were asked for.
SELECT
    endpoint,
    count(*) AS row_total,
    count(DISTINCT response_id) AS response_total,
    CAST(sum(coalesce(strlen(body), 0)) AS BIGINT) AS body_bytes,
    count(DISTINCT request_id) AS indexed_ids
FROM api_responses
GROUP BY endpoint

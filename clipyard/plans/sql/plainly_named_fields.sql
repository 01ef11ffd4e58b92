-- The fields of the successful responses, for bodies whose names are plain words and do not repeat.
WITH objects AS (
    SELECT DISTINCT response_id, endpoint, fetched_at, body
    FROM api_responses
    WHERE status = 200 AND json_valid(body) AND regexp_matches(body, '^\s*\{')
), fields AS (
    SELECT endpoint, replace(regexp_replace(node.fullkey, '\[\d+\]', '[]', 'g'), '"', '') AS place,
           CASE WHEN node.type = 'VARCHAR' THEN 'string'
                WHEN node.type IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(node.type)
                ELSE 'number' END AS json_type,
           count(*) AS occurrences, count(DISTINCT response_id) AS responses,
           min(fetched_at) AS first_seen_at, max(fetched_at) AS last_seen_at
    FROM objects, json_tree(body) AS node
    GROUP BY ALL
)
SELECT endpoint, place AS path, json_type, occurrences, responses,
       responses / max(responses) OVER (PARTITION BY endpoint) AS response_share,
       first_seen_at, last_seen_at
FROM fields

-- Each response once: whether it is its request's current one, and its document if it is readable.
-- uses: item_fields
WITH objects AS (
    SELECT DISTINCT *,
           CASE WHEN status = 200 AND json_valid(body) AND regexp_matches(body, '^\s*\{')
                THEN body END AS object_text
    FROM api_responses
), nodes AS (
    SELECT response_id, endpoint, node.type, regexp_replace(node.fullkey, '\[\d+\]', '[]') AS place
    FROM objects, json_tree(object_text) AS node
    WHERE node.type <> 'NULL'
), misshapen AS (
    SELECT response_id
    FROM nodes JOIN item_fields USING (endpoint)
    WHERE CASE WHEN place = '$.items' THEN type <> 'ARRAY'
               WHEN starts_with('$.items[].' || field_path, place || '.') THEN type <> 'OBJECT'
               WHEN place IN ('$.nextPageToken', '$.items[].' || field_path) AND kind <> 'object'
               THEN type IN ('OBJECT', 'ARRAY') END
)
SELECT *,
       CASE WHEN response_id NOT IN (FROM misshapen) THEN object_text END AS document,
       row_number() OVER (
           PARTITION BY endpoint, request_id, page_token
           ORDER BY status IS NOT DISTINCT FROM 200 DESC, fetched_at DESC, response_id DESC
       ) = 1 AS is_current
FROM objects

-- uses: src_channels
WITH known AS (
    SELECT channel_id FROM channels UNION SELECT channel_id FROM src_channels
), parts AS (
    SELECT ticket_id, channel_id AS typed_text,
           unnest(regexp_extract_all(lower(channel_id), '[a-z0-9_-]+')) AS part
    FROM channel_requests ANTI JOIN known USING (channel_id)
)
SELECT typed_text, channel_id, count(DISTINCT ticket_id) AS tickets
FROM parts JOIN known ON lower(channel_id) = part
GROUP BY typed_text, channel_id

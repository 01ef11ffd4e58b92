-- uses: src_channels
SELECT channel_id, count(DISTINCT ticket_id) AS tickets, min(requested_at) AS first_requested_at,
       channel_id IN (SELECT channel_id FROM channels) AS is_stored,
       channel_id IN (SELECT request_id FROM api_responses WHERE endpoint = 'channels')
           AS is_fetched,
       channel_id IN (SELECT channel_id FROM src_channels) AS is_loadable
FROM channel_requests
WHERE channel_id <> ''
GROUP BY channel_id

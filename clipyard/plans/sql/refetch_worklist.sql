-- uses: checked_responses, playlist_pages, landed_entries, requested_channels
WITH uploads AS (
    SELECT uploads_playlist_id AS playlist_id FROM requested_channels WHERE channel_id <> ''
), listed AS (
    SELECT video_id FROM landed_entries WHERE request_id IN (FROM uploads)
), needed(endpoint, request_id, page_token) AS (
    SELECT 'channels', channel_id, NULL FROM channel_requests WHERE channel_id <> ''
    UNION SELECT 'playlistItems', playlist_id, NULL FROM uploads
    UNION SELECT 'playlistItems', playlist_id, next_token
          FROM playlist_pages SEMI JOIN uploads USING (playlist_id)
    UNION SELECT 'videos', video_id, NULL FROM listed
    UNION SELECT 'commentThreads', video_id, NULL FROM listed
)
SELECT needed.*,
       CASE WHEN count(response_id) = 0 THEN 'never_fetched'
            WHEN bool_or(status = 200) THEN 'bad_json' ELSE 'http_error' END AS reason,
       count(response_id) AS attempts
FROM needed LEFT JOIN checked_responses AS got
  ON got.endpoint = needed.endpoint AND got.request_id = needed.request_id
 AND got.page_token IS NOT DISTINCT FROM needed.page_token
GROUP BY ALL
HAVING count(document) FILTER (is_current) = 0

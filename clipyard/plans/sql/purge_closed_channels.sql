-- uses: checked_responses, stored_columns
WITH closed AS (
    SELECT channel_id
    FROM channels JOIN checked_responses ON request_id = channel_id
    WHERE endpoint = 'channels' AND page_token IS NULL AND is_current
      AND len(json_extract(document, '$.items[*]')) = 0
), closed_playlists AS (
    SELECT playlist_id FROM playlists SEMI JOIN closed USING (channel_id)
), unlisted AS (
    SELECT video_id FROM playlist_items SEMI JOIN closed_playlists USING (playlist_id)
    EXCEPT
    SELECT video_id FROM playlist_items ANTI JOIN closed_playlists USING (playlist_id)
), fates(table_name, gone) AS (
    SELECT 'channels', channel_id IN (FROM closed) FROM channels
    UNION ALL SELECT 'playlists', channel_id IN (FROM closed) FROM playlists
    UNION ALL SELECT 'playlist_items', playlist_id IN (FROM closed_playlists) FROM playlist_items
    UNION ALL SELECT 'videos', video_id IN (FROM unlisted) FROM videos
    UNION ALL SELECT 'video_comments', video_id IN (FROM unlisted) FROM video_comments
)
SELECT table_name, count(*) FILTER (gone) AS removed, count(fates.table_name) - removed AS remaining
FROM (SELECT DISTINCT table_name FROM stored_columns) LEFT JOIN fates USING (table_name)
GROUP BY table_name

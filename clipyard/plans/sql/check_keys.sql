-- uses: item_values
WITH landed AS (
    SELECT table_name, text AS key_value, count(*) AS incoming
    FROM item_values
    JOIN (VALUES ('channels', 'channels', 'channel_id'),
                 ('playlists', 'channels', 'uploads_playlist_id'),
                 ('videos', 'videos', 'video_id')) AS keys(table_name, endpoint, column_name)
      USING (endpoint, column_name)
    WHERE is_current AND (endpoint = 'videos' OR item_no = 1)
    GROUP BY ALL
), kept(table_name, key_value, found) AS (
    SELECT 'channels', channel_id, true FROM channels
    UNION ALL SELECT 'playlists', playlist_id, true FROM playlists
    UNION ALL SELECT 'videos', video_id, true FROM videos
)
SELECT landed.*, found IS NOT NULL AS is_stored
FROM landed LEFT JOIN kept USING (table_name, key_value)
WHERE landed.key_value IS NULL OR incoming > 1 OR found

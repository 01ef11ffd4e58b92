-- The keys that a load of the requested channels offers to each table, and whether it has them.
-- uses: requested_channels, requested_playlists, requested_entries, src_videos, src_comments
SELECT 'channels' AS table_name, channel_id AS row_key,
       EXISTS (FROM channels AS kept WHERE kept.channel_id = landed.channel_id) AS is_stored
FROM requested_channels AS landed
UNION ALL
SELECT 'playlists', playlist_id,
       EXISTS (FROM playlists AS kept WHERE kept.playlist_id = landed.playlist_id)
FROM requested_playlists AS landed
UNION ALL
SELECT 'playlist_items', playlist_id || '/' || video_id,
       EXISTS (FROM playlist_items AS kept
               WHERE kept.playlist_id = landed.playlist_id AND kept.video_id = landed.video_id)
FROM requested_entries AS landed
UNION ALL
SELECT 'videos', video_id, EXISTS (FROM videos AS kept WHERE kept.video_id = landed.video_id)
FROM src_videos AS landed SEMI JOIN requested_entries USING (video_id)
UNION ALL
SELECT 'video_comments', comment_id,
       EXISTS (FROM video_comments AS kept WHERE kept.comment_id = landed.comment_id)
FROM src_comments AS landed SEMI JOIN requested_entries USING (video_id)

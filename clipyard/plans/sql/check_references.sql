WITH dangling(link_name, missing_id) AS (
    SELECT 'playlist_channel', channel_id FROM playlists ANTI JOIN channels USING (channel_id)
    UNION ALL
    SELECT 'entry_playlist', playlist_id FROM playlist_items ANTI JOIN playlists USING (playlist_id)
    UNION ALL SELECT 'entry_video', video_id FROM playlist_items ANTI JOIN videos USING (video_id)
    UNION ALL SELECT 'comment_video', video_id FROM video_comments ANTI JOIN videos USING (video_id)
    UNION ALL SELECT 'video_entry', video_id FROM videos ANTI JOIN playlist_items USING (video_id)
)
SELECT link_name, missing_id, count(*) AS row_count
FROM dangling
WHERE missing_id IS NOT NULL
GROUP BY ALL

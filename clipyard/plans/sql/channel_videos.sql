SELECT channels.channel_id, channel_name, playlists.playlist_id, videos.*
FROM channels
JOIN playlists USING (channel_id)
JOIN playlist_items USING (playlist_id)
JOIN videos USING (video_id)

-- uses: requested_channels, requested_playlists, requested_entries, src_videos
SELECT channel_name, count(*) AS video_count, avg(duration_s) AS avg_duration_s
FROM requested_channels
JOIN requested_playlists USING (channel_id)
JOIN requested_entries USING (playlist_id)
JOIN src_videos USING (video_id)
GROUP BY channel_name
ORDER BY avg_duration_s NULLS LAST, channel_name

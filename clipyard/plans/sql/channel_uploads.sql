-- Each channel's distinct stored videos.
-- uses: channel_videos
SELECT DISTINCT * EXCLUDE (playlist_id, channel_name) FROM channel_videos

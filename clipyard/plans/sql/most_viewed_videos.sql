-- uses: channel_videos
SELECT channel_name, video_name
FROM (SELECT DISTINCT channel_name, video_name, view_count FROM channel_videos)
ORDER BY view_count DESC NULLS FIRST, channel_name NULLS LAST, video_name NULLS LAST
LIMIT 10

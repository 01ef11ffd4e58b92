-- uses: channel_videos
SELECT channel_name, video_name, comment_count
FROM channel_videos
ORDER BY comment_count DESC NULLS FIRST, video_id, channel_id
LIMIT 10

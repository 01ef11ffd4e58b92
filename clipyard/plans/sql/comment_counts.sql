-- uses: channel_videos
SELECT video_name, comment_count
FROM channel_videos
ORDER BY comment_count DESC NULLS FIRST, video_id

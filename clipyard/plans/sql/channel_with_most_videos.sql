-- uses: channel_videos
SELECT channel_name, count(*) AS video_count
FROM channel_videos
GROUP BY channel_name
ORDER BY video_count DESC, channel_name NULLS LAST
LIMIT 1

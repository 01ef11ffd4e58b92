-- uses: channel_videos
SELECT channel_name, video_name, published_at
FROM channel_videos
WHERE year(published_at) = 2022
ORDER BY channel_name NULLS LAST, video_id

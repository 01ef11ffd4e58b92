-- uses: channel_videos
SELECT channel_name, avg(duration_s) AS avg_duration_s
FROM channel_videos
GROUP BY channel_name
ORDER BY avg_duration_s NULLS LAST, channel_name NULLS LAST

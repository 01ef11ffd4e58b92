-- uses: videos_with_channels, channel_with_most_videos, most_viewed_videos, comment_counts
-- uses: most_liked_video, like_counts, channel_views, published_in_year, average_duration
-- uses: most_commented_videos
SELECT 1 AS question_no, 'videos_with_channels' AS query_name, count(*) AS row_count
FROM videos_with_channels
UNION ALL SELECT 2, 'channel_with_most_videos', count(*) FROM channel_with_most_videos
UNION ALL SELECT 3, 'most_viewed_videos', count(*) FROM most_viewed_videos
UNION ALL SELECT 4, 'comment_counts', count(*) FROM comment_counts
UNION ALL SELECT 5, 'most_liked_video', count(*) FROM most_liked_video
UNION ALL SELECT 6, 'like_counts', count(*) FROM like_counts
UNION ALL SELECT 7, 'channel_views', count(*) FROM channel_views
UNION ALL SELECT 8, 'published_in_year', count(*) FROM published_in_year
UNION ALL SELECT 9, 'average_duration', count(*) FROM average_duration
UNION ALL SELECT 10, 'most_commented_videos', count(*) FROM most_commented_videos

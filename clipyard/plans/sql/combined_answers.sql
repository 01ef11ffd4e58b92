-- uses: videos_with_channels, channel_with_most_videos, most_viewed_videos, comment_counts
-- uses: most_liked_video, like_counts, channel_views, published_in_year, average_duration
-- uses: most_commented_videos
SELECT question_no, channel_name, video_name,
       coalesce(video_count, comment_count, like_count, total_views) AS amount,
       published_at, avg_duration_s
FROM (
    SELECT 1 AS question_no, * FROM videos_with_channels
    UNION ALL BY NAME SELECT 2 AS question_no, * FROM channel_with_most_videos
    UNION ALL BY NAME SELECT 3 AS question_no, * FROM most_viewed_videos
    UNION ALL BY NAME SELECT 4 AS question_no, * FROM comment_counts
    UNION ALL BY NAME SELECT 5 AS question_no, * FROM most_liked_video
    UNION ALL BY NAME SELECT 6 AS question_no, * FROM like_counts
    UNION ALL BY NAME SELECT 7 AS question_no, * FROM channel_views
    UNION ALL BY NAME SELECT 8 AS question_no, * FROM published_in_year
    UNION ALL BY NAME SELECT 9 AS question_no, * FROM average_duration
    UNION ALL BY NAME SELECT 10 AS question_no, * FROM most_commented_videos
)

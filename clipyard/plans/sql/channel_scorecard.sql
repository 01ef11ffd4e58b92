-- uses: channel_uploads
WITH counted AS (
    SELECT video_id, count(DISTINCT comment_id) AS comments FROM video_comments GROUP BY video_id
)
SELECT channel_id, channel_name, count(video_id) AS video_count,
       coalesce(sum(video.view_count), 0)::BIGINT AS video_views,
       coalesce(sum(like_count), 0)::BIGINT AS video_likes,
       coalesce(sum(comment_count), 0)::BIGINT AS reported_comments,
       coalesce(sum(comments), 0)::BIGINT AS stored_comments,
       CASE WHEN video_views > 0 THEN video_likes / video_views END AS like_rate,
       avg(duration_s) AS avg_duration_s, max(video.published_at) AS last_upload_at
FROM channels
LEFT JOIN channel_uploads AS video USING (channel_id)
LEFT JOIN counted USING (video_id)
GROUP BY channel_id, channel_name

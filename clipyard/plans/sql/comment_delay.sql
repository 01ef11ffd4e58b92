-- uses: channel_uploads
WITH delays AS (
    SELECT channel_id,
           min(epoch_us(written.published_at) - epoch_us(video.published_at)) / 1e6 AS delay
    FROM video_comments AS written JOIN channel_uploads AS video USING (video_id)
    WHERE comment_id IS NOT NULL
    GROUP BY channel_id, video_id, comment_id
    HAVING delay IS NOT NULL
)
SELECT channel_id, count(*) AS comment_total, median(delay) AS median_delay_s,
       count(*) FILTER (delay < 86400) / count(*) AS first_day_share
FROM delays
GROUP BY channel_id

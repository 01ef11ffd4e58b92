-- uses: channel_uploads
WITH dated AS (
    SELECT channel_id, video_id, published_at, date_trunc('week', published_at)::DATE AS monday,
           (epoch_us(published_at) - lag(epoch_us(published_at)) OVER in_order) / 1e6 AS gap,
           coalesce(monday - lag(monday) OVER in_order > 7, true) AS starts_streak
    FROM channel_uploads
    WHERE published_at IS NOT NULL
    WINDOW in_order AS (PARTITION BY channel_id ORDER BY published_at, video_id)
), streaks AS (
    SELECT *, max(monday) FILTER (starts_streak)
                  OVER (PARTITION BY channel_id ORDER BY published_at, video_id) AS since
    FROM dated
)
SELECT channel_id, count(*) AS uploads, median(gap) AS median_gap_s, max(gap) AS longest_gap_s,
       (max(monday - since) // 7 + 1)::INTEGER AS longest_streak_weeks
FROM streaks
GROUP BY channel_id
HAVING count(*) >= 2

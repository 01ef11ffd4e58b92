-- uses: channel_uploads
SELECT channel_id, video_id, view_count, median(view_count) OVER earlier AS baseline_views,
       view_count / baseline_views AS lift
FROM channel_uploads
WHERE published_at IS NOT NULL AND view_count IS NOT NULL
WINDOW earlier AS (PARTITION BY channel_id ORDER BY published_at, video_id
                   ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier = 10 AND baseline_views > 0 AND view_count >= 10 * baseline_views

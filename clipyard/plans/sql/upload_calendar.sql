-- uses: channel_uploads
WITH dated AS (
    SELECT *, year(published_at)::INTEGER AS upload_year,
           month(published_at)::INTEGER AS upload_month,
           channel_id = min(channel_id) OVER (PARTITION BY video_id) AS counts_views
    FROM channel_uploads
    WHERE published_at IS NOT NULL
)
SELECT upload_year, upload_month, count(DISTINCT video_id) AS video_count,
       count(DISTINCT channel_id) AS channel_count,
       coalesce(sum(view_count) FILTER (counts_views), 0)::BIGINT AS total_views
FROM dated
GROUP BY ROLLUP (upload_year, upload_month)

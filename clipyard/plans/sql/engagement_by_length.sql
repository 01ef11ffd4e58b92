SELECT CASE WHEN duration_s IS NULL THEN 'unknown' WHEN duration_s < 240 THEN 'short'
            WHEN duration_s <= 1200 THEN 'medium' ELSE 'long' END AS length_band,
       caption_status, count(*) AS video_count, median(view_count) AS median_views,
       coalesce(sum(like_count) FILTER (view_count > 0), 0)
           / sum(view_count) FILTER (view_count > 0) AS like_rate,
       coalesce(sum(comment_count) FILTER (view_count > 0), 0)
           / sum(view_count) FILTER (view_count > 0) AS comment_rate
FROM videos
GROUP BY length_band, caption_status

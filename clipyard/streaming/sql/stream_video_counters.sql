-- uses: valid_items
SELECT video_id, count(*) AS observations,
       min(fetched_at) AS first_at, arg_min(view_count, fetch_order) AS first_views,
       max(fetched_at) AS latest_at, arg_max(view_count, fetch_order) AS latest_views,
       max(view_count) AS peak_views
FROM valid_items
WHERE endpoint = 'videos'
GROUP BY video_id

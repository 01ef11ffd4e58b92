-- Each video's latest observation on each day.
-- uses: valid_items
SELECT video_id, fetched_at::DATE AS fetch_day, video_name, view_count, like_count
FROM valid_items
WHERE endpoint = 'videos'
QUALIFY fetch_order = max(fetch_order) OVER (PARTITION BY video_id, fetch_day)

-- The latest valid item of every fetched video, listed or not.
-- uses: valid_items
SELECT video_id, video_name, description, published_at, view_count, like_count, favorite_count,
       comment_count, duration_s, caption_status
FROM valid_items
WHERE endpoint = 'videos'
QUALIFY fetch_order = max(fetch_order) OVER (PARTITION BY video_id)

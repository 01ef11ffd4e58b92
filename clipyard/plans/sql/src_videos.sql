-- uses: valid_items, landed_entries
SELECT video_id, video_name, description, published_at, view_count, like_count, favorite_count,
       comment_count, duration_s, caption_status
FROM valid_items
WHERE endpoint = 'videos' AND is_current AND request_id IN (SELECT video_id FROM landed_entries)
QUALIFY fetch_order = max(fetch_order) OVER (PARTITION BY video_id)

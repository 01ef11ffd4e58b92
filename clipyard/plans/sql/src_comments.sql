-- uses: valid_items, landed_entries
SELECT comment_id, video_id, comment_text, author, published_at
FROM valid_items
WHERE endpoint = 'commentThreads' AND is_current AND page_token IS NULL AND item_no <= 50
  AND request_id IN (SELECT video_id FROM landed_entries)
QUALIFY fetch_order = max(fetch_order) OVER (PARTITION BY comment_id)

-- uses: valid_items
SELECT channel_id, channel_name, description, published_at, uploads_playlist_id,
       subscriber_count, view_count
FROM valid_items
WHERE endpoint = 'channels' AND is_current AND item_no = 1
QUALIFY fetch_order = max(fetch_order) OVER (PARTITION BY channel_id)

-- The valid items of all readable responses, with the typed columns of their tables.
-- uses: item_values
SELECT response_id, endpoint, request_id, page_token, fetched_at, is_current, item_no,
       max(text) FILTER (column_name = 'channel_id') AS channel_id,
       max(text) FILTER (column_name = 'channel_name') AS channel_name,
       max(text) FILTER (column_name = 'description') AS description,
       max(text) FILTER (column_name = 'uploads_playlist_id') AS uploads_playlist_id,
       max(text) FILTER (column_name = 'playlist_id') AS playlist_id,
       max(text) FILTER (column_name = 'video_id') AS video_id,
       max(text) FILTER (column_name = 'video_name') AS video_name,
       max(text) FILTER (column_name = 'caption_status') AS caption_status,
       max(text) FILTER (column_name = 'comment_id') AS comment_id,
       max(text) FILTER (column_name = 'comment_text') AS comment_text,
       max(text) FILTER (column_name = 'author') AS author,
       max(counter) FILTER (column_name = 'subscriber_count') AS subscriber_count,
       max(counter) FILTER (column_name = 'view_count') AS view_count,
       max(counter) FILTER (column_name = 'like_count') AS like_count,
       max(counter) FILTER (column_name = 'favorite_count') AS favorite_count,
       max(counter) FILTER (column_name = 'comment_count') AS comment_count,
       max(clock_time) AS published_at,
       max(duration_s) AS duration_s,
       row_number() OVER (ORDER BY fetched_at, response_id, item_no) AS fetch_order
FROM item_values
GROUP BY response_id, endpoint, request_id, page_token, fetched_at, is_current, item_no
HAVING count(problem) = 0

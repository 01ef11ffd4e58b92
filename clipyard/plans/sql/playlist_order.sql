-- uses: playlist_pages, valid_items
WITH RECURSIVE walk AS (
    SELECT playlist_id, response_id, next_token, [response_id] AS visited
    FROM playlist_pages
    WHERE page_token IS NULL
    UNION ALL
    SELECT page.playlist_id, page.response_id, page.next_token, visited || [page.response_id]
    FROM walk JOIN playlist_pages AS page
      ON page.playlist_id = walk.playlist_id AND page.page_token = walk.next_token
    WHERE NOT list_contains(visited, page.response_id)
)
SELECT walk.playlist_id,
       row_number() OVER (PARTITION BY walk.playlist_id ORDER BY len(visited), item_no) AS entry_no,
       len(visited)::INTEGER AS page_no,
       video_id
FROM walk JOIN valid_items USING (response_id)

-- uses: src_playlists, playlist_pages
SELECT list.playlist_id,
       count(page.response_id) AS pages,
       coalesce(sum(page.item_count), 0)::BIGINT AS items,
       count(page.response_id) FILTER (page.page_token IS NULL) = 1
           AND count(page.response_id) FILTER (page.next_token IS NULL) = 1
           AND count(page.next_token) = count(named.response_id) AS complete
FROM src_playlists AS list
LEFT JOIN playlist_pages AS page ON page.playlist_id = list.playlist_id
LEFT JOIN playlist_pages AS named
       ON named.playlist_id = page.playlist_id AND named.page_token = page.next_token
GROUP BY list.playlist_id

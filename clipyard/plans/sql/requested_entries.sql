-- The distinct entries of the requested channels' completely fetched playlists.
-- uses: landed_entries, requested_playlists, src_page_audit
SELECT min(channel_id) AS channel_id, playlist_id, video_id
FROM landed_entries
WHERE request_id IN (SELECT playlist_id FROM requested_playlists)
  AND request_id IN (SELECT playlist_id FROM src_page_audit WHERE complete)
GROUP BY playlist_id, video_id

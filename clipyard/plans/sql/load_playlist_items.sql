-- uses: requested_entries
SELECT * FROM playlist_items
UNION ALL
SELECT * FROM requested_entries ANTI JOIN playlist_items USING (playlist_id, video_id)

-- uses: landed_entries
SELECT channel_id, playlist_id, video_id FROM landed_entries

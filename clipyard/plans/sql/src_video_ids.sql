-- uses: landed_entries
SELECT video_id FROM landed_entries

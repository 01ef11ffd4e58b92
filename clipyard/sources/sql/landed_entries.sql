-- The valid items on the current pages of the valid channels' uploads playlists.
-- uses: valid_items, src_channels
SELECT request_id, channel_id, playlist_id, video_id
FROM valid_items
WHERE endpoint = 'playlistItems' AND is_current
  AND request_id IN (SELECT uploads_playlist_id FROM src_channels)

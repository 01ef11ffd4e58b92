-- uses: requested_channels
SELECT uploads_playlist_id AS playlist_id, min(channel_id) AS channel_id
FROM requested_channels
GROUP BY uploads_playlist_id

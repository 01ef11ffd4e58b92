-- uses: requested_playlists
SELECT * FROM playlists
UNION ALL
SELECT * FROM requested_playlists ANTI JOIN playlists USING (playlist_id)

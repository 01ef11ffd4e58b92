-- The columns of the five stored tables.
SELECT table_name, column_name
FROM information_schema.columns
WHERE table_name IN ('channels', 'playlists', 'playlist_items', 'videos', 'video_comments')

-- Every value of the five stored tables as text, beside its row's first column.
SELECT 'channels' AS table_name, *
FROM (SELECT channel_id AS row_key, COLUMNS(*)::VARCHAR FROM channels)
UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (row_key))))
UNION ALL
SELECT 'playlists', *
FROM (SELECT playlist_id AS row_key, COLUMNS(*)::VARCHAR FROM playlists)
UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (row_key))))
UNION ALL
SELECT 'playlist_items', *
FROM (SELECT channel_id AS row_key, COLUMNS(*)::VARCHAR FROM playlist_items)
UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (row_key))))
UNION ALL
SELECT 'videos', *
FROM (SELECT video_id AS row_key, COLUMNS(*)::VARCHAR FROM videos)
UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (row_key))))
UNION ALL
SELECT 'video_comments', *
FROM (SELECT comment_id AS row_key, COLUMNS(*)::VARCHAR FROM video_comments)
UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (row_key))))

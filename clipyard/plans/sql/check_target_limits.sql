-- uses: stored_values
SELECT table_name, row_key, column_name, length(text) AS found
FROM stored_values
WHERE length(text) > 255
  AND table_name || '.' || column_name
      NOT IN ('channels.description', 'video_comments.comment_text')
UNION ALL
SELECT table_name, row_key, column_name, try_cast(text AS BIGINT) AS found
FROM stored_values
WHERE found NOT BETWEEN -2147483648 AND 2147483647
  AND table_name || '.' || column_name IN ('channels.view_count', 'videos.like_count',
      'videos.favorite_count', 'videos.comment_count', 'videos.duration_s')

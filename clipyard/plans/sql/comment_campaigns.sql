SELECT trim(regexp_replace(lower(comment_text), '[ \t\r\n]+', ' ', 'g'), ' ') AS message,
       count(DISTINCT video_id) AS video_total, count(DISTINCT comment_id) AS comment_total,
       count(DISTINCT nullif(author, '')) AS author_total,
       min(published_at) AS first_at, max(published_at) AS last_at
FROM video_comments
WHERE comment_id IS NOT NULL AND video_id IS NOT NULL AND length(message) >= 20
GROUP BY message
HAVING video_total >= 5

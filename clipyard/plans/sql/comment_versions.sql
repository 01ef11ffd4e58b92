-- Each distinct text of each comment, in either table.
SELECT video_id, comment_id, comment_text
FROM (FROM video_comments UNION ALL BY NAME FROM english_comments)
WHERE video_id IS NOT NULL AND comment_id IS NOT NULL AND comment_text IS NOT NULL
GROUP BY ALL

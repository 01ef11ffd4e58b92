-- The exact uses of every word in the distinct comments.
SELECT word, count(*) AS uses
FROM (
    SELECT unnest(regexp_extract_all(lower(comment_text), '[\p{L}\p{M}\p{Nd}]+')) AS word
    FROM (SELECT DISTINCT comment_id, comment_text FROM video_comments WHERE comment_id IS NOT NULL)
)
GROUP BY word

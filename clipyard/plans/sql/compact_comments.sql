SELECT * EXCLUDE (repeats), sum(repeats) OVER same_id::BIGINT AS copies,
       count(*) OVER same_id AS variants
FROM (SELECT *, count(*) AS repeats FROM video_comments WHERE comment_id IS NOT NULL GROUP BY ALL)
WINDOW same_id AS (PARTITION BY comment_id)
QUALIFY row_number() OVER (
    same_id
    ORDER BY list_count([video_id, comment_text, author, published_at::VARCHAR]) DESC,
             video_id DESC, comment_text DESC, author DESC, published_at DESC) = 1

-- uses: src_comments, requested_entries
SELECT * FROM video_comments
UNION ALL
SELECT *
FROM src_comments
SEMI JOIN requested_entries USING (video_id) ANTI JOIN video_comments USING (comment_id)

-- uses: channel_uploads
SELECT channel_id,
       row_number() OVER (PARTITION BY channel_id
                          ORDER BY count(DISTINCT comment_id) DESC, author)::INTEGER AS place,
       author, count(DISTINCT comment_id) AS comment_total, count(DISTINCT video_id) AS video_total,
       max(video_comments.published_at) AS last_comment_at
FROM video_comments JOIN channel_uploads USING (video_id)
WHERE author <> '' AND comment_id IS NOT NULL
GROUP BY channel_id, author
QUALIFY place <= 10

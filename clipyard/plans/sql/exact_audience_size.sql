-- uses: channel_uploads
SELECT channel_id, year(written.published_at)::INTEGER AS comment_year,
       count(DISTINCT author) AS authors
FROM video_comments AS written JOIN channel_uploads USING (video_id)
WHERE author <> '' AND written.published_at IS NOT NULL
GROUP BY channel_id, ROLLUP (comment_year)

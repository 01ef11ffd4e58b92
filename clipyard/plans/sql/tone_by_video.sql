-- uses: comment_versions, signed_terms, channel_uploads
WITH versions AS (
    SELECT video_id, comment_id, coalesce(sum(weight), 0) AS valence
    FROM comment_versions LEFT JOIN signed_terms USING (comment_text)
    GROUP BY video_id, comment_id, comment_text
), scored AS (
    SELECT video_id, min(valence) AS valence FROM versions GROUP BY video_id, comment_id
)
SELECT channel_id, video_id, count(*) AS comment_total,
       count(*) FILTER (valence > 0) AS positive,
       count(*) FILTER (valence = 0) AS neutral,
       count(*) FILTER (valence < 0) AS negative,
       avg(trunc(valence / sqrt(pow(valence, 2) + 15) * 1000000)) / 1000000 AS mean_tone
FROM scored JOIN channel_uploads USING (video_id)
GROUP BY GROUPING SETS ((channel_id, video_id), (channel_id))

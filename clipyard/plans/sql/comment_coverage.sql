SELECT video_id, comment_count AS reported, count(DISTINCT comment_id) AS stored_comments,
       CASE WHEN reported IS NOT NULL
            THEN greatest(least(reported, 50)::HUGEINT - stored_comments, 0)::BIGINT
       END AS shortfall,
       CASE WHEN reported > 0 THEN stored_comments / reported END AS coverage
FROM videos LEFT JOIN video_comments USING (video_id)
GROUP BY video_id, comment_count

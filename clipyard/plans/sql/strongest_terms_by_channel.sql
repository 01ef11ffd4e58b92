-- uses: comment_versions, signed_terms, channel_uploads
WITH uses AS (
    SELECT DISTINCT video_id, comment_id, term, negated, weight
    FROM comment_versions JOIN signed_terms USING (comment_text)
), pulls AS (
    SELECT channel_id, if(weight > 0, 'praise', 'blame') AS side, term, negated,
           count(*) AS comment_total, sum(weight)::BIGINT AS pull
    FROM uses JOIN channel_uploads USING (video_id)
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY channel_id, side
                             ORDER BY abs(pull) DESC, term)::INTEGER AS place
FROM pulls
QUALIFY place <= 5

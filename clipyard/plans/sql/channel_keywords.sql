-- uses: channel_uploads
WITH occurrences AS (
    SELECT channel_id, unnest(regexp_extract_all(lower(video_name), '[\p{L}\p{M}\p{Nd}]+')) AS word
    FROM channel_uploads
), scored AS (
    SELECT channel_id, word, count(*) AS uses,
           uses * ln(count(DISTINCT channel_id) OVER () / count(*) OVER (PARTITION BY word))
               AS score
    FROM occurrences
    GROUP BY channel_id, word
)
SELECT channel_id,
       row_number() OVER (PARTITION BY channel_id
                          ORDER BY round(score, 9) DESC, word)::INTEGER AS place,
       word, uses, score
FROM scored
QUALIFY place <= 5

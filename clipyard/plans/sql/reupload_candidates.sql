WITH titles AS (
    SELECT video_id, duration_s::HUGEINT AS duration_s,
           list_distinct(regexp_extract_all(lower(video_name), '[\p{L}\p{M}\p{Nd}]+')) AS words
    FROM videos
    WHERE len(words) >= 3
), pairs AS (
    SELECT a.video_id AS video_a, b.video_id AS video_b,
           len(list_intersect(a.words, b.words)) AS shared,
           len(a.words) + len(b.words) - shared AS combined
    FROM titles AS a JOIN titles AS b
      ON b.duration_s BETWEEN a.duration_s - 2 AND a.duration_s + 2 AND a.video_id < b.video_id
)
SELECT video_a, video_b, shared / combined AS similarity FROM pairs WHERE 5 * shared >= 4 * combined

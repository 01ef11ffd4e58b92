WITH marked AS (
    SELECT *, published_at - lag(published_at) OVER (PARTITION BY video_id ORDER BY published_at)
                  > INTERVAL 30 MINUTE AS after_pause
    FROM (SELECT DISTINCT video_id, comment_id, published_at FROM video_comments)
    WHERE COLUMNS(*) IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause)
                  OVER (PARTITION BY video_id ORDER BY published_at) AS burst
    FROM marked
)
SELECT video_id, min(published_at) AS started_at, max(published_at) AS ended_at,
       count(*) AS comment_total
FROM numbered
GROUP BY video_id, burst
HAVING count(*) >= 3

-- uses: channel_uploads
WITH ranked AS (
    SELECT channel_id, view_count,
           sum(view_count) OVER (PARTITION BY channel_id) AS total,
           sum(view_count) OVER (PARTITION BY channel_id ORDER BY view_count DESC, video_id)
               - view_count AS ahead
    FROM channel_uploads
    WHERE view_count >= 0
), spread AS (
    SELECT channel_id, sum(abs(a.view_count - b.view_count)) / 2 AS differences
    FROM ranked AS a JOIN ranked AS b USING (channel_id)
    GROUP BY channel_id
)
SELECT channel_id, count(*) AS video_count, max(view_count) / total AS top_share,
       count(*) FILTER (5 * ahead < 4 * total) AS videos_for_80_percent,
       differences / (count(*) * total) AS gini
FROM ranked JOIN spread USING (channel_id)
WHERE total > 0
GROUP BY channel_id, total, differences

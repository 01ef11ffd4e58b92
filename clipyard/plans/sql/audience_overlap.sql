-- uses: channel_uploads
WITH audiences AS (
    SELECT channel_id, author, count(*) OVER (PARTITION BY channel_id) AS size
    FROM video_comments JOIN channel_uploads USING (video_id)
    WHERE author <> ''
    GROUP BY channel_id, author
)
SELECT a.channel_id AS channel_a, b.channel_id AS channel_b, count(*) AS shared_authors,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM audiences AS a JOIN audiences AS b ON a.author = b.author AND a.channel_id < b.channel_id
GROUP BY a.channel_id, b.channel_id, a.size, b.size
HAVING count(*) >= 3 AND 20 * count(*) >= a.size + b.size - count(*)

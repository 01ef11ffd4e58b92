-- uses: audience_overlap
WITH RECURSIVE ties(one, other) AS (
    SELECT channel_a, channel_b FROM audience_overlap
    UNION ALL
    SELECT channel_b, channel_a FROM audience_overlap
), reach(channel_id, origin) AS (
    SELECT channel_id, channel_id FROM channels
    UNION
    SELECT other, origin FROM reach JOIN ties ON one = channel_id WHERE origin < other
)
SELECT channel_id, min(origin) AS community_id,
       count(*) OVER (PARTITION BY min(origin)) AS community_size
FROM reach
GROUP BY channel_id

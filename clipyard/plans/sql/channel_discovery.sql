-- uses: channel_links
WITH RECURSIVE reach(channel_id, hops) AS (
    SELECT channel_id, 0 FROM channels SEMI JOIN channel_requests USING (channel_id)
    UNION
    SELECT target, hops + 1
    FROM reach JOIN channel_links USING (channel_id)
    WHERE hops < (SELECT count(*) FROM channels)
)
SELECT channel_id, min(hops) AS hops, channel_id IN (SELECT channel_id FROM channels) AS is_stored
FROM reach
GROUP BY channel_id

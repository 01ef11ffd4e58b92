-- uses: requested_channels
SELECT * FROM channels
UNION ALL
SELECT * FROM requested_channels ANTI JOIN channels USING (channel_id)

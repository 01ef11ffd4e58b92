-- The valid landed profiles of the channels that somebody asked for.
-- uses: src_channels
SELECT * FROM src_channels SEMI JOIN channel_requests USING (channel_id)

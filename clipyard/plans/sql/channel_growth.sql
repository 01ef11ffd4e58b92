-- uses: src_channels, landed_entries
WITH unstored AS (
    SELECT playlist_id, video_id FROM landed_entries
    EXCEPT
    SELECT playlist_id, video_id FROM playlist_items
)
SELECT channel_id, landed.channel_name,
       landed.subscriber_count - kept.subscriber_count AS subscriber_gain,
       landed.view_count - kept.view_count AS view_gain,
       CASE WHEN kept.subscriber_count > 0 THEN subscriber_gain / kept.subscriber_count END
           AS subscriber_growth,
       (SELECT count(*) FROM unstored WHERE playlist_id = landed.uploads_playlist_id) AS new_uploads
FROM src_channels AS landed JOIN channels AS kept USING (channel_id)

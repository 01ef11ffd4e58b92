-- uses: requested_channels, requested_playlists, requested_entries, src_videos, src_comments
-- uses: src_page_audit, checked_responses
WITH new_videos AS (FROM src_videos SEMI JOIN requested_entries USING (video_id)),
new_comments AS (FROM src_comments SEMI JOIN requested_entries USING (video_id)),
merged_channels AS (
    FROM channels ANTI JOIN requested_channels USING (channel_id) UNION ALL FROM requested_channels
), merged_playlists AS (
    FROM playlists UNION ALL FROM requested_playlists ANTI JOIN playlists USING (playlist_id)
), unlisted_entries AS (
    SELECT playlist_id, video_id
    FROM playlist_items
    SEMI JOIN requested_playlists USING (playlist_id)
    SEMI JOIN (FROM src_page_audit WHERE complete) USING (playlist_id)
    ANTI JOIN requested_entries USING (playlist_id, video_id)
), merged_entries AS (
    FROM playlist_items ANTI JOIN unlisted_entries USING (playlist_id, video_id)
    UNION ALL FROM requested_entries ANTI JOIN playlist_items USING (playlist_id, video_id)
), merged_videos AS (FROM videos ANTI JOIN new_videos USING (video_id) UNION ALL FROM new_videos),
merged_comments AS (
    FROM video_comments ANTI JOIN new_comments USING (comment_id) UNION ALL FROM new_comments
), closed AS (
    SELECT channel_id
    FROM merged_channels JOIN checked_responses ON request_id = channel_id
    WHERE endpoint = 'channels' AND page_token IS NULL AND is_current
      AND len(json_extract(document, '$.items[*]')) = 0
), closed_playlists AS (SELECT playlist_id FROM merged_playlists SEMI JOIN closed USING (channel_id)),
gone AS (
    SELECT video_id FROM merged_entries SEMI JOIN closed_playlists USING (playlist_id)
    EXCEPT SELECT video_id FROM merged_entries ANTI JOIN closed_playlists USING (playlist_id)
), states(table_name, row_key, is_final, content) AS (
    SELECT 'channels', channel_id, false, to_json(t) FROM channels AS t
    UNION ALL SELECT 'channels', channel_id, true, to_json(t)
    FROM merged_channels AS t ANTI JOIN closed USING (channel_id)
    UNION ALL SELECT 'playlists', playlist_id, false, to_json(t) FROM playlists AS t
    UNION ALL SELECT 'playlists', playlist_id, true, to_json(t)
    FROM merged_playlists AS t ANTI JOIN closed USING (channel_id)
    UNION ALL SELECT 'playlist_items', playlist_id || '/' || video_id, false, to_json(t)
    FROM playlist_items AS t
    UNION ALL SELECT 'playlist_items', playlist_id || '/' || video_id, true, to_json(t)
    FROM merged_entries AS t ANTI JOIN closed_playlists USING (playlist_id)
    UNION ALL SELECT 'videos', video_id, false, to_json(t) FROM videos AS t
    UNION ALL SELECT 'videos', video_id, true, to_json(t)
    FROM merged_videos AS t ANTI JOIN gone USING (video_id)
    UNION ALL SELECT 'video_comments', comment_id, false, to_json(t) FROM video_comments AS t
    UNION ALL SELECT 'video_comments', comment_id, true, to_json(t)
    FROM merged_comments AS t ANTI JOIN gone USING (video_id)
), compared AS (
    SELECT table_name, row_key, count(*) FILTER (NOT is_final) AS rows_before,
           count(*) FILTER (is_final) AS rows_after
    FROM states
    WHERE row_key IS NOT NULL
    GROUP BY table_name, row_key
    HAVING list(content::VARCHAR ORDER BY content::VARCHAR) FILTER (is_final) IS DISTINCT FROM
           list(content::VARCHAR ORDER BY content::VARCHAR) FILTER (NOT is_final)
)
SELECT table_name, row_key,
       CASE 0 WHEN rows_before THEN 'inserted' WHEN rows_after THEN 'deleted' ELSE 'updated' END
           AS outcome,
       rows_before, rows_after
FROM compared

-- uses: valid_items, latest_videos
WITH profiles AS (
    SELECT * FROM valid_items WHERE endpoint = 'channels' AND item_no = 1
), names AS (
    SELECT channel_id, arg_max(channel_name, fetch_order) AS channel_name FROM profiles GROUP BY 1
), owners AS (
    SELECT uploads_playlist_id AS playlist_id, arg_max(channel_id, fetch_order) AS channel_id
    FROM profiles
    GROUP BY 1
), entries AS (
    SELECT DISTINCT playlist_id, video_id FROM valid_items WHERE endpoint = 'playlistItems'
), threads AS (
    SELECT arg_max(video_id, fetch_order) AS commented_video
    FROM valid_items
    WHERE endpoint = 'commentThreads' AND page_token IS NULL AND item_no <= 50
    GROUP BY comment_id
)
SELECT channel_id, channel_name, playlist_id, video_id, video_name, view_count,
       (SELECT count(*) FROM threads WHERE commented_video = video_id) AS stored_comments
FROM names
JOIN owners USING (channel_id) JOIN entries USING (playlist_id) JOIN latest_videos USING (video_id)

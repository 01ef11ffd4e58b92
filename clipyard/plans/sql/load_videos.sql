-- uses: src_videos, requested_entries
SELECT * FROM videos
UNION ALL
SELECT *
FROM src_videos SEMI JOIN requested_entries USING (video_id) ANTI JOIN videos USING (video_id)

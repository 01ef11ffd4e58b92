-- uses: latest_videos
SELECT landed.*,
       CASE WHEN kept.video_id IS NULL THEN 'inserted'
            WHEN landed IS DISTINCT FROM kept THEN 'updated' ELSE 'unchanged' END AS outcome
FROM latest_videos AS landed LEFT JOIN videos AS kept ON kept.video_id = landed.video_id
UNION ALL
SELECT *, 'unchanged' FROM videos ANTI JOIN latest_videos USING (video_id)

-- uses: daily_snapshots
WITH gains AS (
    SELECT today.*, today.view_count - eve.view_count AS view_gain
    FROM daily_snapshots AS today JOIN daily_snapshots AS eve
      ON eve.video_id = today.video_id AND eve.fetch_day = today.fetch_day - 1
)
SELECT fetch_day,
       row_number() OVER (PARTITION BY fetch_day
                          ORDER BY view_gain DESC, video_id)::INTEGER AS place,
       video_id, video_name, view_gain
FROM gains
WHERE view_gain > 0
QUALIFY place <= 10

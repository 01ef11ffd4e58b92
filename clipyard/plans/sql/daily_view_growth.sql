-- uses: daily_snapshots
SELECT video_id, fetch_day, view_count, like_count,
       (fetch_day - lag(fetch_day) OVER days)::INTEGER AS gap_days,
       view_count - lag(view_count) OVER days AS view_gain,
       like_count - lag(like_count) OVER days AS like_gain
FROM daily_snapshots
WINDOW days AS (PARTITION BY video_id ORDER BY fetch_day)

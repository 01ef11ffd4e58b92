-- uses: valid_items
WITH marked AS (
    SELECT *, video_name IS DISTINCT FROM
                  lag(video_name) OVER (PARTITION BY video_id ORDER BY fetch_order) AS changed
    FROM valid_items
    WHERE endpoint = 'videos'
), numbered AS (
    SELECT *, count_if(changed) OVER (PARTITION BY video_id ORDER BY fetch_order) AS version_no
    FROM marked
)
SELECT video_id, version_no::INTEGER AS version_no, video_name, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY video_id ORDER BY version_no) AS valid_to,
       count(*) AS observations
FROM numbered
GROUP BY video_id, version_no, video_name

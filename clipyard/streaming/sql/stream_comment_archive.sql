-- uses: valid_items
SELECT comment_id, video_id, comment_text, author, published_at,
       min(fetched_at) OVER same_id AS first_seen_at,
       count(DISTINCT response_id) OVER same_id AS sightings
FROM valid_items
WHERE endpoint = 'commentThreads'
WINDOW same_id AS (PARTITION BY comment_id)
QUALIFY fetch_order = max(fetch_order) OVER same_id

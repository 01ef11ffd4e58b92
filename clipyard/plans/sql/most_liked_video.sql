SELECT video_name, like_count FROM videos ORDER BY like_count DESC NULLS FIRST, video_id LIMIT 1

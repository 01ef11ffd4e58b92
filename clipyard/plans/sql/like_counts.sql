SELECT video_name, like_count FROM videos ORDER BY like_count NULLS LAST, video_id

SELECT channel_name, view_count AS total_views FROM channels

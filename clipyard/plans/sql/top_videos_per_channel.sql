-- uses: channel_uploads
SELECT channel_id, metric,
       row_number() OVER (PARTITION BY channel_id, metric
                          ORDER BY metric_value DESC, video_id)::INTEGER AS place,
       video_id, video_name, metric_value
FROM channel_uploads
UNPIVOT (metric_value FOR metric IN (view_count AS views, like_count AS likes,
                                     comment_count AS comments))
QUALIFY place <= 10

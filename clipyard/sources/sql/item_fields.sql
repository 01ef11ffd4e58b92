-- The scalars that each endpoint's items should hold.
SELECT * FROM (VALUES
    ('channels', 'channel_id', 'id', 'text'),
    ('channels', 'channel_name', 'snippet.title', 'text'),
    ('channels', 'description', 'snippet.description', 'text'),
    ('channels', 'published_at', 'snippet.publishedAt', 'time'),
    ('channels', 'uploads_playlist_id', 'contentDetails.relatedPlaylists.uploads', 'text'),
    ('channels', 'subscriber_count', 'statistics.subscriberCount', 'counter'),
    ('channels', 'view_count', 'statistics.viewCount', 'counter'),
    ('playlistItems', 'channel_id', 'snippet.channelId', 'text'),
    ('playlistItems', 'playlist_id', 'snippet.playlistId', 'text'),
    ('playlistItems', 'video_id', 'snippet.resourceId.videoId', 'text'),
    ('videos', 'video_id', 'id', 'text'),
    ('videos', 'video_name', 'snippet.title', 'text'),
    ('videos', 'description', 'snippet.description', 'text'),
    ('videos', 'published_at', 'snippet.publishedAt', 'time'),
    ('videos', 'view_count', 'statistics.viewCount', 'counter'),
    ('videos', 'like_count', 'statistics.likeCount', 'counter'),
    ('videos', 'favorite_count', 'statistics.favoriteCount', 'counter'),
    ('videos', 'comment_count', 'statistics.commentCount', 'counter'),
    ('videos', 'duration_s', 'contentDetails.duration', 'duration'),
    ('videos', 'caption_status', 'contentDetails.caption', 'text'),
    ('videos', 'statistics', 'statistics', 'object'),
    ('commentThreads', 'comment_id', 'snippet.topLevelComment.id', 'text'),
    ('commentThreads', 'video_id', 'snippet.topLevelComment.snippet.videoId', 'text'),
    ('commentThreads', 'comment_text', 'snippet.topLevelComment.snippet.textDisplay', 'text'),
    ('commentThreads', 'author', 'snippet.topLevelComment.snippet.authorDisplayName', 'text'),
    ('commentThreads', 'published_at', 'snippet.topLevelComment.snippet.publishedAt', 'time')
) AS fields(endpoint, column_name, field_path, kind)

-- uses: channel_videos
SELECT channel_name, video_name FROM channel_videos

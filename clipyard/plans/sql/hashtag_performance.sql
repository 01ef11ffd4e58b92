-- uses: channel_uploads
WITH tagged AS (
    SELECT DISTINCT video_id, view_count, like_count,
           unnest(regexp_extract_all(lower(text), '(?:^|[ \t\r\n])#([\p{L}\p{M}\p{Nd}_]+)', 1))
               AS hashtag
    FROM (SELECT *, unnest([video_name, description]) AS text FROM videos)
), reach AS (
    SELECT hashtag, count(DISTINCT channel_id) AS channel_count
    FROM tagged LEFT JOIN channel_uploads USING (video_id)
    GROUP BY hashtag
)
SELECT hashtag, count(*) AS video_count, channel_count,
       coalesce(sum(view_count), 0)::BIGINT AS total_views,
       coalesce(sum(like_count), 0)::BIGINT AS total_likes
FROM tagged JOIN reach USING (hashtag)
GROUP BY hashtag, channel_count

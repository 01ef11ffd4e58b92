-- The named authors who have posted a campaign's message.
-- uses: comment_campaigns
SELECT DISTINCT author
FROM video_comments
WHERE comment_id IS NOT NULL AND video_id IS NOT NULL AND author <> ''
  AND trim(regexp_replace(lower(comment_text), '[ \t\r\n]+', ' ', 'g'), ' ')
      IN (SELECT message FROM comment_campaigns)

-- The ids that each stored channel links to in its video descriptions.
-- uses: channel_uploads
SELECT DISTINCT channel_id, target
FROM (SELECT channel_id, unnest([regexp_extract(parts[i + 1], '^[A-Za-z0-9_-]*')
                                 FOR i IN range(2, len(parts)) IF parts[i] = 'channel']) AS target
      FROM (SELECT channel_id, string_split(description, '/') AS parts FROM channel_uploads))
WHERE target <> ''

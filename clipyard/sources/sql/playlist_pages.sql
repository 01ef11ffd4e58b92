-- The readable current pages of all playlists.
-- uses: checked_responses
SELECT response_id, request_id AS playlist_id, page_token,
       json_extract_string(document, '$.nextPageToken') AS next_token,
       len(json_extract(document, '$.items[*]')) AS item_count
FROM checked_responses
WHERE endpoint = 'playlistItems' AND is_current AND document IS NOT NULL

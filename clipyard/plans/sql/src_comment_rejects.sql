-- uses: checked_responses, item_values, landed_entries
WITH faults AS (SELECT response_id, problem FROM item_values WHERE item_no <= 50)
SELECT request_id,
       CASE WHEN status IS DISTINCT FROM 200 THEN 'http_error'
            WHEN document IS NULL THEN 'bad_json'
            WHEN json_extract_string(document, '$.items') IS NULL
              OR response_id IN (SELECT response_id FROM faults WHERE problem = 'missing')
            THEN 'missing_field'
            WHEN response_id IN (SELECT response_id FROM faults WHERE problem = 'bad_time')
            THEN 'bad_time' END AS reason
FROM checked_responses
WHERE endpoint = 'commentThreads' AND is_current AND page_token IS NULL
  AND request_id IN (SELECT video_id FROM landed_entries) AND reason IS NOT NULL

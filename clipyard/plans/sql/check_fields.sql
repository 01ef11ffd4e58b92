-- uses: item_values
SELECT response_id, endpoint, item_no, column_name, problem
FROM item_values
WHERE is_current AND problem IS NOT NULL AND (endpoint <> 'channels' OR item_no = 1)

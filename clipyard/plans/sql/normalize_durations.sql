-- uses: item_values
SELECT response_id, item_no, text AS duration_text, duration_s, with_days_s
FROM item_values
WHERE kind = 'duration'

-- uses: item_values
SELECT response_id, item_no, text AS published_text, clock_time AS published_at
FROM item_values
WHERE kind = 'time'

-- uses: item_values
SELECT response_id, item_no, split_part(field_path, '.', 2) AS counter_name,
       counter AS counter_value,
       CASE WHEN text IS NULL THEN 'absent' WHEN counter IS NULL THEN 'malformed' ELSE 'ok' END
           AS outcome
FROM item_values
WHERE kind = 'counter'

-- uses: document_words
WITH items AS (
    SELECT item_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, least(len(words), 10) AS size
    FROM benchmark
    WHERE len(words) > 0
),
windows AS (
    SELECT item_id,
           unnest([array_to_string(words[i : i + size - 1], ' ')
                   FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM items
),
stretches AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([array_to_string(words[i : i + size - 1], ' ')
                   FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM document_words JOIN (SELECT DISTINCT size FROM items) ON size <= len(words)
),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS place
    FROM stretches JOIN windows USING (passage)
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM document_words) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words

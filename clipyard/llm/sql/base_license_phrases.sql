-- uses: document_words
WITH places AS (
    SELECT doc_id, unnest(range(len(words))) AS start,
           unnest([CASE WHEN words[i + 1 : i + 4] = ['under', 'the', 'mit', 'license'] THEN 'mit'
                        WHEN words[i + 1 : i + 4] = ['apache', 'license', 'version', '2'] THEN 'apache-2'
                        WHEN words[i + 1 : i + 3] = ['cc', 'by', 'nc'] THEN 'cc-by-nc' END
                   FOR i IN range(len(words))]) AS label
    FROM document_words
)
SELECT doc_id, n_words, count(label) AS n_base, min(start) AS first_word, max(start) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM (SELECT doc_id, len(words) AS n_words FROM document_words)
LEFT JOIN (FROM places WHERE label IS NOT NULL) USING (doc_id)
GROUP BY doc_id, n_words

-- uses: document_words
WITH names(phrase, width, label) AS (
    VALUES ('gnu general public license', 4, 'gpl'), ('apache license', 2, 'apache'),
        ('cc by', 2, 'cc-by'), ('mit license', 2, 'mit')
), places AS (
    SELECT doc_id, label, unnest(list_filter(
        range(len(words)), lambda i: array_to_string(words[i + 1:i + width], ' ') = phrase
    )) AS word
    FROM document_words JOIN names ON width <= len(words)
)
SELECT doc_id, n_words, count(word) AS n_base, min(word) AS first_word, max(word) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM (SELECT doc_id, len(words) AS n_words FROM document_words) LEFT JOIN places USING (doc_id)
GROUP BY doc_id, n_words

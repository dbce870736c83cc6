-- uses: document_words
WITH items AS (
    SELECT item_id, least(len(words), 13) AS width, words
    FROM (
        SELECT item_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
        FROM benchmark
    )
    WHERE len(words) > 0
), windows AS (
    SELECT item_id, unnest(list_transform(
        range(len(words) - width + 1), lambda i: array_to_string(words[i + 1:i + width], ' ')
    )) AS passage
    FROM items
), passages AS (
    SELECT doc_id, width, unnest(range(len(words) - width + 1)) AS start, unnest(list_transform(
        range(len(words) - width + 1), lambda i: array_to_string(words[i + 1:i + width], ' ')
    )) AS passage
    FROM document_words JOIN (SELECT DISTINCT width FROM items) ON width <= len(words)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS word
    FROM passages JOIN windows USING (passage)
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM document_words) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words

WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), tokens AS (
    SELECT doc_id, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), kept AS (
    SELECT lang, term, count(*)::HUGEINT AS n FROM tokens GROUP BY ALL HAVING count(DISTINCT doc_id) >= 3
), groups AS (
    SELECT DISTINCT lang, source FROM texts
), lang_shares AS (
    SELECT lang, term, 1 + 1000000000 * (n + 1) // sum(n + 1) OVER (PARTITION BY lang) AS q FROM kept
), counts AS (
    SELECT lang, source, term, q, coalesce(n, 0)::HUGEINT AS n
    FROM groups JOIN lang_shares USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM tokens GROUP BY ALL) USING (lang, source, term)
), shares AS (
    SELECT *, 1 + 1000000000 * (n + 1) // sum(n + 1) OVER (PARTITION BY lang, source) AS p FROM counts
), sums AS (
    SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
    FROM shares a JOIN shares b USING (lang, term)
    GROUP BY ALL
), items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM groups JOIN (SELECT lang, source AS item FROM groups) USING (lang) LEFT JOIN sums USING (lang, source, item)
    WHERE source != item
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM items
QUALIFY part = 'pair' OR rank <= 200

WITH RECURSIVE sizes AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        [3, 1, 2][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sizes
    GROUP BY source
), sharings AS (
    SELECT 0 AS step, *, 1.5::DOUBLE * sum(source_size) OVER () * weight / sum(weight) OVER () AS target FROM sources
    UNION ALL
    SELECT step + 1, source, source_size, weight,
        if(target >= 2 * source_size, 2 * source_size, target + weight
            * sum(greatest(target - 2 * source_size, 0)) OVER () / sum(if(target < 2 * source_size, weight, 0)) OVER ())
    FROM sharings
    WHERE step < (SELECT count(*) FROM sources)
)
SELECT doc_id, size, source_size, target
FROM sizes JOIN sharings ON sizes.source IS NOT DISTINCT FROM sharings.source
WHERE step = (SELECT count(*) FROM sources)

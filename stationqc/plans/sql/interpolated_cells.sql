-- Every slot's value with all gaps filled, and with the short ones filled. A direction has two parts.
-- uses: grid_cells
WITH parts AS (
    SELECT station, ts, slot, channel, 'plain' AS part, value FROM grid_cells WHERE channel NOT LIKE 'winddir%'
    UNION ALL
    SELECT station, ts, slot, channel, unnest(['sin', 'cos']), unnest([sin(radians(value)), cos(radians(value))])
    FROM grid_cells
    WHERE channel LIKE 'winddir%'
), bracketed AS (
    SELECT *, max(slot) OVER (PARTITION BY station) AS last_slot,
        last(value IGNORE NULLS) OVER up AS v0, last(if(value IS NULL, NULL, slot) IGNORE NULLS) OVER up AS s0,
        last(value IGNORE NULLS) OVER down AS v1, last(if(value IS NULL, NULL, slot) IGNORE NULLS) OVER down AS s1
    FROM parts
    WINDOW up AS (PARTITION BY station, channel, part ORDER BY slot),
        down AS (PARTITION BY station, channel, part ORDER BY slot DESC)
)
SELECT station, ts, channel, part, value,
    coalesce(value, v0 + (v1 - v0) / (s1 - s0) * (slot - s0), v0) AS all_filled,
    if(coalesce(s1, last_slot + 1) - s0 - 1 <= 12, all_filled, NULL) AS short_filled
FROM bracketed

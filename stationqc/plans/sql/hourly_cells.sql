-- Each weather and soil channel of the hourly product, without and with short gaps filled.
-- uses: grid_cells, despike_longwave
WITH despiked AS (
    SELECT g.station, g.ts, slot, channel, if(channel = 'ldnco_avg' AND d.ts IS NOT NULL, ldnco_avg, value) AS value
    FROM grid_cells g
    LEFT JOIN despike_longwave d ON d.station = g.station AND d.ts = g.ts
), parts AS (
    SELECT station, ts, slot, channel, 'plain' AS part, value FROM despiked WHERE channel NOT LIKE 'winddir%'
    UNION ALL
    SELECT station, ts, slot, channel, unnest(['sin', 'cos']), unnest([sin(radians(value)), cos(radians(value))])
    FROM despiked
    WHERE channel LIKE 'winddir%'
), bracketed AS (
    SELECT *, max(slot) OVER (PARTITION BY station) AS last_slot,
        last(value IGNORE NULLS) OVER up AS v0, last(if(value IS NULL, NULL, slot) IGNORE NULLS) OVER up AS s0,
        last(value IGNORE NULLS) OVER down AS v1, last(if(value IS NULL, NULL, slot) IGNORE NULLS) OVER down AS s1
    FROM parts
    WINDOW up AS (PARTITION BY station, channel, part ORDER BY slot),
        down AS (PARTITION BY station, channel, part ORDER BY slot DESC)
), variants AS (
    SELECT station, date_trunc('hour', ts) AS ts, channel, part, unnest([false, true]) AS gap_filled, unnest([
        value,
        if(coalesce(s1, last_slot + 1) - s0 <= 13, coalesce(value, v0 + (v1 - v0) / (s1 - s0) * (slot - s0), v0), NULL)
    ]) AS value
    FROM bracketed
), hours AS (
    SELECT station, ts, channel, gap_filled, coalesce(
        avg(value) FILTER (part = 'plain'),
        degrees(atan2(avg(value) FILTER (part = 'sin'), avg(value) FILTER (part = 'cos')))
    ) AS value
    FROM variants
    GROUP BY station, ts, channel, gap_filled
)
SELECT station, ts, channel, gap_filled,
    if(EXISTS (
        SELECT 1 FROM site_rules r
        WHERE r.kind = 'blackout' AND r.channel = c.channel AND coalesce(r.station = c.station, true)
            AND coalesce(r.start_ts <= c.ts, true) AND coalesce(c.ts < r.end_ts, true)
    ), NULL, value) AS value
FROM hours c

-- uses: grid_cells, despike_longwave, snow_depth_product
WITH despiked AS (
    SELECT g.station, g.ts, slot, channel, value AS raw,
        if(channel = 'ldnco_avg' AND d.ts IS NOT NULL, ldnco_avg, value) AS kept
    FROM grid_cells g
    LEFT JOIN despike_longwave d ON d.station = g.station AND d.ts = g.ts
), parts AS (
    SELECT *, 'plain' AS part, kept AS value FROM despiked WHERE channel NOT LIKE 'winddir%'
    UNION ALL
    SELECT *, unnest(['sin', 'cos']), unnest([sin(radians(kept)), cos(radians(kept))])
    FROM despiked
    WHERE channel LIKE 'winddir%'
), bracketed AS (
    SELECT *, max(slot) OVER (PARTITION BY station) AS last_slot,
        last(value IGNORE NULLS) OVER up AS v0, last(if(value IS NULL, NULL, slot) IGNORE NULLS) OVER up AS s0,
        last(value IGNORE NULLS) OVER down AS v1, last(if(value IS NULL, NULL, slot) IGNORE NULLS) OVER down AS s1
    FROM parts
    WINDOW up AS (PARTITION BY station, channel, part ORDER BY slot),
        down AS (PARTITION BY station, channel, part ORDER BY slot DESC)
), lines AS (
    SELECT *, CASE WHEN coalesce(s1, last_slot + 1) - s0 <= 13
        THEN coalesce(value, v0 + (v1 - v0) / (s1 - s0) * (slot - s0), v0) END AS line
    FROM bracketed
), filled AS (
    SELECT station, ts, channel, raw, kept, coalesce(
        max(line) FILTER (part = 'plain'),
        degrees(atan2(max(line) FILTER (part = 'sin'), max(line) FILTER (part = 'cos')))
    ) AS filled
    FROM lines
    GROUP BY station, ts, channel, raw, kept
), flagged AS (
    SELECT station, ts, channel, filled, patch_value,
        CASE
            WHEN EXISTS (
                SELECT 1 FROM site_rules r
                WHERE r.kind = 'blackout' AND r.channel = c.channel AND coalesce(r.station = c.station, true)
                    AND coalesce(r.start_ts <= c.ts, true) AND coalesce(c.ts < r.end_ts, true)
            ) THEN 'B'
            WHEN patch_id IS NOT NULL THEN 'P'
            WHEN kept IS NULL AND filled IS NOT NULL THEN 'F'
            WHEN kept IS NULL AND raw IS NOT NULL THEN 'D'
            WHEN filled IS NULL THEN 'M'
            ELSE 'G'
        END AS flag
    FROM filled c
    LEFT JOIN (
        FROM channel_patches QUALIFY patch_id = max(patch_id) OVER (PARTITION BY station, ts, channel)
    ) USING (station, ts, channel)
), cells AS (
    SELECT *, CASE flag WHEN 'B' THEN NULL WHEN 'P' THEN patch_value ELSE filled END AS value FROM flagged
), wide AS (
    PIVOT cells ON channel IN (
        'rh_10ft', 'rh_20ft', 'bp_kpa_avg', 'airtc_20ft_avg', 'airtc_10ft_avg', 'wsms_20ft_avg', 'wsms_10ft_avg',
        'winddir_10ft_sd1_wvt', 'winddir_20ft_sd1_wvt', 'sup_avg', 'sdn_avg', 'lupco_avg', 'ldnco_avg', 'sm_5cm_avg',
        'sm_20cm_avg', 'sm_50cm_avg', 'tc_5cm_avg', 'tc_20cm_avg', 'tc_50cm_avg'
    ) USING first(value) AS value, first(flag) AS flag GROUP BY station, ts
)
SELECT station, ts, COLUMNS('(.*)_value$') AS '\1', snow_depth, snow_depth_filtered, concat(*COLUMNS('_flag$')) AS flags
FROM wide
JOIN snow_depth_product USING (station, ts)

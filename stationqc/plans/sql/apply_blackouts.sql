-- uses: latest_cells
WITH cells AS (
    SELECT station, ts, channel, value AS given, if(EXISTS (
        SELECT 1 FROM site_rules r
        WHERE r.kind = 'blackout' AND r.channel = c.channel AND coalesce(r.station = c.station, true)
            AND coalesce(r.start_ts <= c.ts, true) AND coalesce(c.ts < r.end_ts, true)
    ), NULL, value) AS value
    FROM latest_cells c
    WHERE is_met
)
SELECT *
FROM (PIVOT cells ON channel IN (
    'rh_10ft', 'rh_20ft', 'bp_kpa_avg', 'airtc_20ft_avg', 'airtc_10ft_avg', 'wsms_20ft_avg', 'wsms_10ft_avg',
    'winddir_10ft_sd1_wvt', 'winddir_20ft_sd1_wvt', 'sup_avg', 'sdn_avg', 'lupco_avg', 'ldnco_avg', 'sm_5cm_avg',
    'sm_20cm_avg', 'sm_50cm_avg', 'tc_5cm_avg', 'tc_20cm_avg', 'tc_50cm_avg'
) USING first(value) GROUP BY station, ts)
JOIN (
    SELECT station, ts, (count(given) - count(value))::INTEGER AS masked FROM cells GROUP BY station, ts
) USING (station, ts)

-- uses: grid_cells
WITH cells AS (
    SELECT station, ts, channel, patch_id, if(patch_id IS NULL, value, patch_value) AS value
    FROM grid_cells
    LEFT JOIN (
        FROM channel_patches QUALIFY patch_id = max(patch_id) OVER (PARTITION BY station, ts, channel)
    ) USING (station, ts, channel)
)
SELECT *
FROM (PIVOT cells ON channel IN (
    'rh_10ft', 'rh_20ft', 'bp_kpa_avg', 'airtc_20ft_avg', 'airtc_10ft_avg', 'wsms_20ft_avg', 'wsms_10ft_avg',
    'winddir_10ft_sd1_wvt', 'winddir_20ft_sd1_wvt', 'sup_avg', 'sdn_avg', 'lupco_avg', 'ldnco_avg', 'sm_5cm_avg',
    'sm_20cm_avg', 'sm_50cm_avg', 'tc_5cm_avg', 'tc_20cm_avg', 'tc_50cm_avg'
) USING first(value) GROUP BY station, ts)
JOIN (SELECT station, ts, count(patch_id)::INTEGER AS patched FROM cells GROUP BY station, ts) USING (station, ts)

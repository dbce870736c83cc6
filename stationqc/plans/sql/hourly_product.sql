-- uses: hourly_cells, hourly_snow_depth
SELECT *
FROM (PIVOT (FROM hourly_cells WHERE NOT gap_filled) ON channel IN (
    'rh_10ft', 'rh_20ft', 'bp_kpa_avg', 'airtc_20ft_avg', 'airtc_10ft_avg', 'wsms_20ft_avg', 'wsms_10ft_avg',
    'winddir_10ft_sd1_wvt', 'winddir_20ft_sd1_wvt', 'sup_avg', 'sdn_avg', 'lupco_avg', 'ldnco_avg', 'sm_5cm_avg',
    'sm_20cm_avg', 'sm_50cm_avg', 'tc_5cm_avg', 'tc_20cm_avg', 'tc_50cm_avg'
) USING first(value) GROUP BY station, ts)
JOIN hourly_snow_depth USING (station, ts)

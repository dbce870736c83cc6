-- The 29 channels in column order; the first 19 are the weather and soil channels.
SELECT channel, place, place <= 19 AS is_met, channel LIKE 'winddir%' AS is_direction
FROM unnest([
    'rh_10ft', 'rh_20ft', 'bp_kpa_avg', 'airtc_20ft_avg', 'airtc_10ft_avg', 'wsms_20ft_avg', 'wsms_10ft_avg',
    'winddir_10ft_sd1_wvt', 'winddir_20ft_sd1_wvt', 'sup_avg', 'sdn_avg', 'lupco_avg', 'ldnco_avg', 'sm_5cm_avg',
    'sm_20cm_avg', 'sm_50cm_avg', 'tc_5cm_avg', 'tc_20cm_avg', 'tc_50cm_avg', 'tcdt', 'tcdt_avg', 'tcdt_max',
    'tcdt_min', 'tcdt_std', 'irsensor_nadir1_c_avg', 'ldnco', 'ldnco_max', 'ldnco_std', 'ldnco_min'
]) WITH ORDINALITY AS names(channel, place)

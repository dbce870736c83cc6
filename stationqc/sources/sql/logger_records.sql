-- uses: logger_headers, channel_names
PIVOT (
    SELECT file_id, line_no, station, logger_table, ts, channel,
        nullif(fields[list_position([lower(name) FOR name IN names], channel)], '') AS token
    FROM logger_fields
    JOIN logger_headers USING (file_id), channel_names
    WHERE line_no >= 5 AND ts IS NOT NULL AND names IS NOT NULL
) ON channel IN (
    'rh_10ft', 'rh_20ft', 'bp_kpa_avg', 'airtc_20ft_avg', 'airtc_10ft_avg', 'wsms_20ft_avg', 'wsms_10ft_avg',
    'winddir_10ft_sd1_wvt', 'winddir_20ft_sd1_wvt', 'sup_avg', 'sdn_avg', 'lupco_avg', 'ldnco_avg', 'sm_5cm_avg',
    'sm_20cm_avg', 'sm_50cm_avg', 'tc_5cm_avg', 'tc_20cm_avg', 'tc_50cm_avg', 'tcdt', 'tcdt_avg', 'tcdt_max',
    'tcdt_min', 'tcdt_std', 'irsensor_nadir1_c_avg', 'ldnco', 'ldnco_max', 'ldnco_std', 'ldnco_min'
) USING first(token)

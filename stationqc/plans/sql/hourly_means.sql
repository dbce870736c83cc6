-- uses: numbered_grid
SELECT station, date_trunc('hour', ts) AS ts, count(*) FILTER (observed) AS observed_slots, avg(COLUMNS([
    'rh_10ft', 'rh_20ft', 'bp_kpa_avg', 'airtc_20ft_avg', 'airtc_10ft_avg', 'wsms_20ft_avg', 'wsms_10ft_avg',
    'sup_avg', 'sdn_avg', 'lupco_avg', 'ldnco_avg', 'sm_5cm_avg', 'sm_20cm_avg', 'sm_50cm_avg', 'tc_5cm_avg',
    'tc_20cm_avg', 'tc_50cm_avg'
]))
FROM numbered_grid
GROUP BY 1, 2

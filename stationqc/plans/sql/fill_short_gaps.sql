-- uses: interpolated_cells
SELECT *
FROM (PIVOT interpolated_cells ON channel IN (
    'rh_10ft', 'rh_20ft', 'bp_kpa_avg', 'airtc_20ft_avg', 'airtc_10ft_avg', 'wsms_20ft_avg', 'wsms_10ft_avg',
    'sup_avg', 'sdn_avg', 'lupco_avg', 'ldnco_avg', 'sm_5cm_avg', 'sm_20cm_avg', 'sm_50cm_avg', 'tc_5cm_avg',
    'tc_20cm_avg', 'tc_50cm_avg'
) USING first(short_filled) GROUP BY station, ts)
JOIN (
    SELECT station, ts, (count(short_filled) - count(value))::INTEGER AS filled
    FROM interpolated_cells
    WHERE part = 'plain'
    GROUP BY station, ts
) USING (station, ts)

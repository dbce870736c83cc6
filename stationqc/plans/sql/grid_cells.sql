-- One row per slot and weather or soil channel.
-- uses: numbered_grid
SELECT station, ts, slot, observed, channel, value
FROM numbered_grid UNPIVOT INCLUDE NULLS (value FOR channel IN (
    rh_10ft, rh_20ft, bp_kpa_avg, airtc_20ft_avg, airtc_10ft_avg, wsms_20ft_avg, wsms_10ft_avg,
    winddir_10ft_sd1_wvt, winddir_20ft_sd1_wvt, sup_avg, sdn_avg, lupco_avg, ldnco_avg, sm_5cm_avg, sm_20cm_avg,
    sm_50cm_avg, tc_5cm_avg, tc_20cm_avg, tc_50cm_avg
))

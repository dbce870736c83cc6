-- uses: hourly_product
SELECT station, ts::DATE AS day, count(airtc_10ft_avg) AS air_hours, min(airtc_10ft_avg) AS air_min,
    avg(airtc_10ft_avg) AS air_mean, max(airtc_10ft_avg) AS air_max, avg(rh_10ft) AS rh_mean,
    avg(bp_kpa_avg) AS pressure_mean, avg(wsms_10ft_avg) AS wind_mean, max(wsms_10ft_avg) AS wind_max,
    avg(sm_5cm_avg) AS soil_moisture_mean, arg_max(snow_depth_filtered, ts) AS snow_depth_last
FROM hourly_product
GROUP BY ALL

-- uses: screened_longwave
SELECT station, ts::DATE AS day, count(ldnco_avg) AS valid_slots, median(ldnco_avg) AS median_wm2,
    stddev_samp(ldnco_avg) AS std_wm2, avg(stddev_samp(ldnco_avg)) OVER (PARTITION BY station) AS mean_daily_std
FROM screened_longwave
GROUP BY station, day

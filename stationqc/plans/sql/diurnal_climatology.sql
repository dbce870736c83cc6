-- uses: checked_cells
SELECT station, channel, month(ts)::INTEGER AS month_of_year, hour(ts)::INTEGER AS hour_of_day, count(*) AS readings,
    count(DISTINCT ts::DATE) AS n_days, avg(value) AS mean_value, stddev_samp(value) AS std_value
FROM checked_cells
WHERE channel IN ('airtc_10ft_avg', 'rh_10ft', 'wsms_10ft_avg', 'sup_avg') AND value IS NOT NULL
GROUP BY ALL

-- uses: daily_snow_depth
WITH rises AS (
    SELECT a.station, a.day, a.mean_filtered AS depth, a.mean_filtered - b.mean_filtered AS rise,
        a.day - (row_number() OVER (PARTITION BY a.station ORDER BY a.day))::INTEGER AS run
    FROM daily_snow_depth a
    JOIN daily_snow_depth b ON a.station = b.station AND a.day = b.day + 1
    WHERE a.mean_filtered - b.mean_filtered > 0.02
)
SELECT station, min(day) AS first_day, max(day) AS last_day, count(*) AS n_days, sum(rise) AS gain_m,
    max(rise) AS max_rise_m, arg_max(depth, day) AS end_depth
FROM rises
GROUP BY station, run

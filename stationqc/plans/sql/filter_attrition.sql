-- uses: screened_distance, screened_longwave
SELECT station, date_trunc('month', ts)::DATE AS month_start, series, status, count(*) AS slots,
    count(*) / sum(count(*)) OVER (PARTITION BY station, month_start, series) AS share
FROM (
    SELECT station, ts, 'distance' AS series, status FROM screened_distance
    UNION ALL
    SELECT station, ts, 'longwave', status FROM screened_longwave
)
GROUP BY station, month_start, series, status

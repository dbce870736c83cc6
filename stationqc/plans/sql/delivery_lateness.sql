WITH arrivals AS (
    SELECT station, (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS delay,
        ts < max(ts) OVER (
            PARTITION BY station ORDER BY received_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP
        ) AS overtaken
    FROM station_records
)
SELECT station, count(*) AS n_rows, count(*) FILTER (overtaken) AS out_of_order,
    count(*) FILTER (delay > 86400) AS over_one_day, median(delay) AS median_delay_s, max(delay) AS max_delay_s
FROM arrivals
GROUP BY station

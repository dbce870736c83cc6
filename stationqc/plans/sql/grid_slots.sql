SELECT station, first_ts + slot * INTERVAL 10 MINUTE AS ts, slot
FROM (
    SELECT station, min(ts) AS first_ts,
        unnest(range((epoch_us(max(ts)) - epoch_us(min(ts))) // 600000000 + 1)) AS slot
    FROM station_records
    GROUP BY station
)

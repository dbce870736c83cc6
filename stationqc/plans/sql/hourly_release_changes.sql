-- uses: hourly_product
WITH early_records AS (
    FROM station_records WHERE received_at < '2020-10-01'
), old_release AS (
    WITH station_records AS (FROM early_records)
    FROM (
-- repeats: hourly_product
    )
), pairs AS (
    SELECT station, ts, channel, old_value, new_value, abs(new_value - old_value) AS apart
    FROM (FROM old_release UNPIVOT INCLUDE NULLS (old_value FOR channel IN (COLUMNS(* EXCLUDE (station, ts)))))
    LEFT JOIN (FROM hourly_product UNPIVOT (new_value FOR channel IN (COLUMNS(* EXCLUDE (station, ts)))))
    USING (station, ts, channel)
)
SELECT station, ts, channel,
    CASE WHEN old_value IS NULL THEN 'filled' WHEN new_value IS NULL THEN 'withdrawn' ELSE 'revised' END AS change,
    old_value, new_value
FROM pairs
WHERE (old_value IS NULL) != (new_value IS NULL) OR if(channel LIKE 'winddir%', least(apart, 360 - apart), apart) > 1e-6

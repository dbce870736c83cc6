-- uses: unfiltered_snow_depth
SELECT obs_id, o.station, observed_at, depth_m, max(ts) AS slot_ts, arg_max(snow_depth, ts) AS snow_depth,
    arg_max(snow_depth, ts) - depth_m AS error_m
FROM snow_observations o
LEFT JOIN unfiltered_snow_depth d
    ON d.station = o.station AND snow_depth IS NOT NULL AND ts BETWEEN observed_at - INTERVAL 1 HOUR AND observed_at
WHERE observed_at IS NOT NULL AND depth_m IS NOT NULL
GROUP BY obs_id, o.station, observed_at, depth_m

-- uses: snow_depth_product
SELECT station, ts::DATE AS day, count(snow_depth) AS valid_slots, min(snow_depth) AS min_depth,
    avg(snow_depth) AS mean_depth, max(snow_depth) AS max_depth, avg(snow_depth_filtered) AS mean_filtered,
    count(no_snow) AS snow_free_slots
FROM snow_depth_product
GROUP BY ALL

-- uses: snow_depth_product
SELECT station, date_trunc('hour', ts) AS ts, avg(snow_depth) AS snow_depth,
    avg(snow_depth_filtered) AS snow_depth_filtered
FROM snow_depth_product
GROUP BY 1, 2

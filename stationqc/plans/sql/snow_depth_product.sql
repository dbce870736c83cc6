-- uses: unfiltered_snow_depth, snow_free_flags
SELECT station, ts, distance_m, (year(ts) + (month(ts) >= 10)::INTEGER)::INTEGER AS water_year,
    dayofyear(ts)::INTEGER AS day_of_year, snow_depth, no_snow, if(no_snow = 1, NULL, snow_depth) AS snow_depth_filtered
FROM screened_distance
JOIN unfiltered_snow_depth USING (station, ts)
JOIN snow_free_flags USING (station, ts)

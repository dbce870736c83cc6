-- uses: daily_snow_depth
WITH days AS (
    SELECT station, day, mean_filtered AS depth, (year(day) + (month(day) >= 10)::INTEGER)::INTEGER AS water_year,
        max(mean_filtered) OVER (PARTITION BY station, water_year) AS peak_depth
    FROM daily_snow_depth
), covers AS (
    SELECT station, water_year, min(day) AS cover_start, max(day) AS cover_end
    FROM (
        SELECT *, day - (row_number() OVER (PARTITION BY station ORDER BY day))::INTEGER AS run
        FROM days
        WHERE depth > 0.05
    )
    GROUP BY station, water_year, run
    QUALIFY row_number() OVER (PARTITION BY station, water_year ORDER BY count(*) DESC, run) = 1
)
SELECT station, water_year, peak_depth, min(day) FILTER (depth >= peak_depth - 1e-9) AS peak_day,
    count(*) FILTER (depth > 0.05) AS snow_days, cover_start, cover_end
FROM days
LEFT JOIN covers USING (station, water_year)
GROUP BY ALL

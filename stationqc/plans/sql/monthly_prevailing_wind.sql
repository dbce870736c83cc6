-- uses: checked_cells
WITH vectors AS (
    SELECT station, date_trunc('month', ts)::DATE AS month_start, channel, count(*) AS readings,
        avg(sin(radians(value))) AS east, avg(cos(radians(value))) AS north
    FROM checked_cells
    WHERE channel LIKE 'winddir%' AND value IS NOT NULL
    GROUP BY ALL
)
SELECT station, month_start, channel, readings, (degrees(atan2(east, north)) + 360) % 360 AS direction_deg,
    sqrt(east ** 2 + north ** 2) AS steadiness
FROM vectors

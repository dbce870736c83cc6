-- uses: grid_cells
WITH judged AS (
    SELECT *, lag(value) OVER w IS NULL AND lead(value) OVER w IS NULL AS alone
    FROM grid_cells
    WINDOW w AS (PARTITION BY station, channel ORDER BY slot)
)
SELECT station, channel, ts::DATE AS day, count(value) FILTER (alone) AS isolated, count(value) AS valid_slots
FROM judged
GROUP BY ALL
HAVING isolated > 0

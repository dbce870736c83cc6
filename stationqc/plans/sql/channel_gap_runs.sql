-- uses: grid_cells
WITH labeled AS (
    SELECT *, count(value) OVER (PARTITION BY station, channel ORDER BY slot) AS values_before,
        count(value) OVER (PARTITION BY station, channel) AS n_values
    FROM grid_cells
)
SELECT station, channel, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS slots,
    CASE
        WHEN n_values = 0 THEN 'whole'
        WHEN values_before = 0 THEN 'leading'
        WHEN values_before = n_values THEN 'trailing'
        ELSE 'inner'
    END AS place,
    values_before > 0 AND count(*) <= 12 AS fillable
FROM labeled
WHERE value IS NULL
GROUP BY station, channel, values_before, n_values

-- uses: grid_cells
WITH labeled AS (
    SELECT *, slot - row_number() OVER (PARTITION BY station, channel, value ORDER BY slot) AS run
    FROM grid_cells
    WHERE value IS NOT NULL AND split_part(channel, '_', 1) IN ('rh', 'airtc', 'wsms', 'winddir')
)
SELECT station, channel, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS slots, value AS stuck_value
FROM labeled
GROUP BY station, channel, value, run
HAVING count(*) >= 18

-- uses: latest_cells
WITH labeled AS (
    SELECT station, ts, value, count(*) FILTER (value >= 55) OVER (PARTITION BY station ORDER BY ts DESC) AS sound_after
    FROM latest_cells
    WHERE channel = 'bp_kpa_avg' AND value IS NOT NULL
)
SELECT station, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS readings, min(value) AS min_kpa,
    sound_after = 0 AS ongoing
FROM labeled
WHERE value < 55
GROUP BY station, sound_after

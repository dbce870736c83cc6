-- uses: grid_cells
WITH patterns AS (
    SELECT station, ts, coalesce(string_agg(channel, ',' ORDER BY place) FILTER (value IS NULL), '') AS pattern,
        (count(*) - count(value))::INTEGER AS n_channels
    FROM grid_cells
    JOIN channel_names USING (channel)
    GROUP BY station, ts
)
SELECT station, pattern, n_channels, count(*) AS slots, min(ts) AS first_ts, max(ts) AS last_ts
FROM patterns
GROUP BY ALL

-- uses: hourly_cells
WITH judged AS (
    SELECT *, value < valid_above - 1e-9 OR value > valid_below + 1e-9 AS implausible
    FROM hourly_cells
    LEFT JOIN channels USING (channel)
    WHERE NOT gap_filled AND channel NOT LIKE 'winddir%'
)
SELECT station, channel, count(*) AS n_hours, count(*) - count(value) AS null_hours,
    count(*) FILTER (implausible) AS implausible_hours,
    min(ts) FILTER (implausible) AS first_ts, max(ts) FILTER (implausible) AS last_ts
FROM judged
GROUP BY station, channel

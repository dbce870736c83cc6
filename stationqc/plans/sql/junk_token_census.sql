-- uses: record_cells
SELECT channel, token, count(*) AS cells, count(DISTINCT station) AS n_stations, min(ts) AS first_ts, max(ts) AS last_ts
FROM record_cells
WHERE token IS NOT NULL AND value IS NULL
GROUP BY channel, token

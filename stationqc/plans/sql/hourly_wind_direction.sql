-- uses: numbered_grid
SELECT station, date_trunc('hour', ts) AS ts,
    degrees(atan2(avg(sin(radians(COLUMNS('winddir')))), avg(cos(radians(COLUMNS('winddir'))))))
FROM numbered_grid
GROUP BY 1, 2

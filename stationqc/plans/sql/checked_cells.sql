-- uses: latest_cells
SELECT station, ts, channel, value AS unchecked,
    if(value <= valid_above OR value >= valid_below, NULL, value) AS value
FROM latest_cells
LEFT JOIN channels USING (channel)

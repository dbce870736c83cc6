-- uses: checked_cells
SELECT station, site, date_trunc('hour', ts) AS ts, if(min(value) = max(value), min(value), avg(value)) AS air_c
FROM checked_cells
LEFT JOIN stations USING (station)
WHERE channel = 'airtc_10ft_avg' AND value IS NOT NULL
GROUP BY 1, 2, 3

-- uses: interpolated_cells
SELECT station, ts, count(short_filled) OVER w AS valid_slots,
    if(count(short_filled) OVER w = 288, avg(short_filled) OVER w, NULL) AS mean_2d,
    avg(short_filled) OVER w AS partial_mean
FROM interpolated_cells
WHERE channel = 'airtc_10ft_avg'
WINDOW w AS (PARTITION BY station ORDER BY ts ROWS 287 PRECEDING)

-- uses: interpolated_cells
PIVOT (
    SELECT station, ts, channel,
        degrees(atan2(max(short_filled) FILTER (part = 'sin'), max(short_filled) FILTER (part = 'cos'))) AS angle
    FROM interpolated_cells
    WHERE part <> 'plain'
    GROUP BY ALL
) ON channel IN ('winddir_10ft_sd1_wvt', 'winddir_20ft_sd1_wvt') USING first(angle)

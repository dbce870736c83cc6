-- uses: checked_cells
WITH pairs AS (
    SELECT a.station, a.ts, split_part(a.channel, '_', 1) AS quantity, b.value - a.value AS plain,
        if(quantity = 'winddir', plain - 360 * floor((plain + 180) / 360), plain) AS difference
    FROM checked_cells a
    JOIN checked_cells b ON a.station = b.station AND a.ts = b.ts AND b.channel = replace(a.channel, '10ft', '20ft')
    WHERE a.channel LIKE '%10ft%' AND a.value IS NOT NULL AND b.value IS NOT NULL
)
SELECT station, ts::DATE AS day, quantity, count(*) AS pairs, avg(difference) AS mean_diff,
    sqrt(avg(difference ** 2)) AS rms_diff, max(abs(difference)) AS max_abs_diff
FROM pairs
GROUP BY ALL

-- uses: latest_cells
WITH RECURSIVE passes AS (
    SELECT station, date_trunc('month', ts)::DATE AS month_start, 0 AS rounds, count(*) AS total, list(value) AS rest
    FROM latest_cells
    WHERE channel = 'ldnco_avg' AND value IS NOT NULL
    GROUP BY station, month_start
    UNION ALL
    SELECT station, month_start, rounds + 1, total, [v FOR v IN rest IF abs(v - center) <= 3 * deviation] AS inliers
    FROM (SELECT *, list_avg(rest) AS center, list_stddev_samp(rest) AS deviation FROM passes)
    WHERE deviation > 0 AND len(inliers) < len(rest)
)
SELECT station, month_start, rounds, len(rest) AS kept, total - len(rest) AS removed, list_avg(rest) AS mean_wm2,
    list_stddev_samp(rest) AS std_wm2
FROM passes
QUALIFY rounds = max(rounds) OVER (PARTITION BY station, month_start)

-- uses: despike_longwave, screened_longwave
WITH own AS (
    SELECT station, site, ts, unnest(['raw', 'despiked']) AS stage, unnest([r.ldnco_avg, d.ldnco_avg]) AS value
    FROM despike_longwave d
    JOIN latest_readings r USING (station, ts)
    JOIN stations USING (station)
), nearby AS (
    SELECT station AS neighbor, site, ts, ldnco_avg FROM screened_longwave JOIN stations USING (station)
)
SELECT station, neighbor, stage, count(*) AS pairs, avg(value - ldnco_avg) AS bias,
    sqrt(avg((value - ldnco_avg) ** 2)) AS rms_diff
FROM own
JOIN nearby USING (site, ts)
WHERE station <> neighbor AND value - ldnco_avg IS NOT NULL
GROUP BY ALL

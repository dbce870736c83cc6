-- uses: station_outages
WITH outages AS (
    SELECT site, first_ts, last_ts + INTERVAL 10 MINUTE AS end_ts
    FROM station_outages
    JOIN stations USING (station)
    WHERE site IS NOT NULL
), moments AS (
    SELECT site, ts, (SELECT count(*) FROM outages o WHERE o.site = m.site AND first_ts <= ts AND ts < end_ts) AS down
    FROM (SELECT DISTINCT site, unnest([first_ts, end_ts]) AS ts FROM outages) m
), labeled AS (
    SELECT *, lead(ts) OVER w AS next_ts, count(*) FILTER (down < 2) OVER w AS run
    FROM moments
    WINDOW w AS (PARTITION BY site ORDER BY ts)
)
SELECT site, min(ts) AS start_ts, max(next_ts) AS end_ts, max(down) AS peak_stations
FROM labeled
WHERE down >= 2
GROUP BY site, run

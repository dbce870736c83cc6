-- uses: two_week_warmth
WITH looked_up AS (
    SELECT s.station, ts, threshold, if(ts >= first_end, mean_c, NULL) AS mean_c
    FROM grid_slots s
    ASOF LEFT JOIN (
        SELECT *, period_end::TIMESTAMP AS midnight, min(period_end) OVER (PARTITION BY station) AS first_end
        FROM two_week_warmth
    ) w ON s.station = w.station AND ts <= midnight
)
SELECT station, ts, dayofyear(ts) BETWEEN 183 AND 259 AS in_season, mean_c,
    coalesce(mean_c > threshold, false) AS warm, if(in_season OR warm, 1, NULL) AS no_snow
FROM looked_up

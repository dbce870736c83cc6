-- uses: hourly_air
WITH fits AS (
    SELECT a.station, b.station AS donor, corr(a.air_c, b.air_c) AS correlation,
        regr_slope(a.air_c, b.air_c) AS slope, regr_intercept(a.air_c, b.air_c) AS intercept
    FROM hourly_air a
    JOIN hourly_air b ON a.site = b.site AND a.ts = b.ts AND a.station <> b.station
    GROUP BY ALL
    HAVING count(*) >= 12 AND count(DISTINCT a.air_c) > 1 AND count(DISTINCT b.air_c) > 1
), estimates AS (
    SELECT f.station, ts, donor, correlation, intercept + slope * air_c AS estimate_c
    FROM fits f
    JOIN hourly_air h ON h.station = donor
    QUALIFY row_number() OVER (PARTITION BY f.station, ts ORDER BY round(correlation, 12) DESC, donor) = 1
)
SELECT *
FROM (SELECT station, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts FROM hourly_air GROUP BY station)
ANTI JOIN hourly_air USING (station, ts)
LEFT JOIN estimates USING (station, ts)

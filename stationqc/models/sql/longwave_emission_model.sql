-- uses: screened_longwave
WITH points AS (
    SELECT station, s.ldnco_avg AS y, 5.67e-8 * (irsensor_nadir1_c_avg + 273.15) ** 4 AS x
    FROM screened_longwave s
    JOIN numbered_grid USING (station, ts)
    WHERE status = 'kept' AND irsensor_nadir1_c_avg > -20 AND irsensor_nadir1_c_avg < 80
), fits AS (
    SELECT station, count(*) AS slots, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM points
    GROUP BY station
    HAVING count(*) >= 30 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1
)
SELECT station, slots, slope, intercept, sqrt(avg((y - intercept - slope * x) ** 2)) AS rms_error,
    corr(x, y) ** 2 AS r_squared
FROM fits
JOIN points USING (station)
GROUP BY ALL

-- uses: corrected_distance
WITH tested AS (
    SELECT station, ts, distance_m, airtc_10ft_avg, irsensor_nadir1_c_avg, CASE
        WHEN distance_m IS NULL THEN 'missing'
        WHEN coalesce(abs(distance_m - lag(distance_m) OVER w) >= 0.15, true) THEN 'step'
        WHEN coalesce(tcdt_std >= 0.04, true) THEN 'noisy'
        WHEN distance_m <= 0.001 THEN 'near_zero'
        ELSE 'kept'
    END AS status
    FROM corrected_distance
    JOIN numbered_grid USING (station, ts)
    WINDOW w AS (PARTITION BY station ORDER BY ts)
)
SELECT station, ts, status, if(status = 'kept', COLUMNS(* EXCLUDE (station, ts, status)), NULL) FROM tested

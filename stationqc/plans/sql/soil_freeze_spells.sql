-- uses: range_checked_readings
WITH days AS (
    SELECT station, ts::DATE AS day, max(tc_5cm_avg) < 0 AS frozen
    FROM range_checked_readings
    WHERE tc_5cm_avg IS NOT NULL
    GROUP BY ALL
), labeled AS (
    SELECT *, day - (row_number() OVER (PARTITION BY station, frozen ORDER BY day))::INTEGER AS run FROM days
)
SELECT l.station, min(day) AS first_day, max(day) AS last_day, frozen, count(DISTINCT day) AS n_days,
    min(tc_5cm_avg) AS min_soil_c, avg(sm_5cm_avg) AS mean_moisture
FROM labeled l
JOIN range_checked_readings r ON r.station = l.station AND ts::DATE = day
GROUP BY l.station, frozen, run

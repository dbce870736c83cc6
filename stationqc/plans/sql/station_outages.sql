-- uses: grid_slots
WITH absent AS (
    SELECT *, slot - row_number() OVER (PARTITION BY station ORDER BY slot) AS run
    FROM grid_slots
    ANTI JOIN station_records USING (station, ts)
)
SELECT station, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS slots
FROM absent
GROUP BY station, run

-- uses: ground_level
WITH depths AS (
    SELECT s.station, ts, slot, ground_m - distance_m AS raw_depth, if(raw_depth > 0, raw_depth, NULL) AS positive
    FROM screened_distance s
    JOIN grid_slots USING (station, ts)
    JOIN ground_level g ON g.station = s.station AND water_year = year(ts) + (month(ts) >= 10)::INTEGER
), bracketed AS (
    SELECT *, count(raw_depth) OVER up AS run,
        last(positive IGNORE NULLS) OVER up AS v0, last(if(positive IS NULL, NULL, slot) IGNORE NULLS) OVER up AS s0,
        last(positive IGNORE NULLS) OVER down AS v1, last(if(positive IS NULL, NULL, slot) IGNORE NULLS) OVER down AS s1
    FROM depths
    WINDOW up AS (PARTITION BY station ORDER BY slot), down AS (PARTITION BY station ORDER BY slot DESC)
), measured AS (
    SELECT *, if(raw_depth IS NULL, count(*) OVER (PARTITION BY station, run, raw_depth IS NULL), NULL) AS gap_slots
    FROM bracketed
)
SELECT station, ts, raw_depth, gap_slots,
    if(gap_slots > 432, NULL, coalesce(positive, v0 + (v1 - v0) / (s1 - s0) * (slot - s0), v0)) AS snow_depth
FROM measured

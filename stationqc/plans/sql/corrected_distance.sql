-- uses: numbered_grid
WITH factors AS (
    SELECT station, ts, slot, tcdt_avg,
        CASE WHEN airtc_10ft_avg >= -273.15 THEN sqrt((airtc_10ft_avg + 273.15) / 273.15) END AS factor
    FROM numbered_grid
), bracketed AS (
    SELECT *,
        last(factor IGNORE NULLS) OVER up AS v0, last(if(factor IS NULL, NULL, slot) IGNORE NULLS) OVER up AS s0,
        last(factor IGNORE NULLS) OVER down AS v1, last(if(factor IS NULL, NULL, slot) IGNORE NULLS) OVER down AS s1
    FROM factors
    WINDOW up AS (PARTITION BY station ORDER BY slot), down AS (PARTITION BY station ORDER BY slot DESC)
)
SELECT station, ts, coalesce(factor, v0 + (v1 - v0) / (s1 - s0) * (slot - s0), v0) AS sonic_factor,
    tcdt_avg * sonic_factor AS distance_m
FROM bracketed

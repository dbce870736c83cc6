-- uses: screened_distance
WITH temperatures AS (
    SELECT station, ts, slot, airtc_10ft_avg, if(irsensor_nadir1_c_avg > -20, irsensor_nadir1_c_avg, NULL) AS surface,
        date_trunc('week', min(ts) OVER (PARTITION BY station))::DATE + 6 AS first_sunday
    FROM screened_distance
    JOIN grid_slots USING (station, ts)
), bracketed AS (
    SELECT *,
        last(surface IGNORE NULLS) OVER up AS v0, last(if(surface IS NULL, NULL, slot) IGNORE NULLS) OVER up AS s0,
        last(surface IGNORE NULLS) OVER down AS v1, last(if(surface IS NULL, NULL, slot) IGNORE NULLS) OVER down AS s1
    FROM temperatures
    WINDOW up AS (PARTITION BY station ORDER BY slot), down AS (PARTITION BY station ORDER BY slot DESC)
), ruled AS (
    SELECT s.station, kind, threshold
    FROM (SELECT DISTINCT station FROM station_records) s
    JOIN site_rules r ON kind IN ('warm_air', 'warm_infrared') AND coalesce(r.station = s.station, true)
    QUALIFY row_number() OVER (PARTITION BY s.station ORDER BY r.station IS NULL, rule_id DESC) = 1
)
SELECT station, first_sunday + 14 * ceil((ts::DATE - first_sunday) / 14)::INTEGER AS period_end, kind, threshold,
    avg(
        if(kind = 'warm_air', airtc_10ft_avg, coalesce(surface, v0 + (v1 - v0) / (s1 - s0) * (slot - s0), v0))
    ) AS mean_c
FROM bracketed
JOIN ruled USING (station)
GROUP BY ALL

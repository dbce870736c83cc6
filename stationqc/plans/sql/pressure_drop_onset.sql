-- uses: latest_cells
WITH days AS (
    SELECT station, ts::DATE AS day, median(value) AS kpa
    FROM latest_cells
    WHERE channel = 'bp_kpa_avg' AND value IS NOT NULL
    GROUP BY ALL
), splits AS (
    SELECT station, s.day AS onset_day,
        avg(d.kpa) FILTER (d.day < s.day) AS before_kpa, avg(d.kpa) FILTER (d.day >= s.day) AS after_kpa,
        count(*) FILTER (d.day < s.day) * count(*) FILTER (d.day >= s.day) * (before_kpa - after_kpa) ** 2 AS score
    FROM days s
    JOIN days d USING (station)
    GROUP BY station, s.day
)
SELECT station, onset_day, before_kpa, after_kpa, EXISTS (
    SELECT 1 FROM site_rules r WHERE kind = 'blackout' AND channel = 'bp_kpa_avg' AND r.station = s.station
) AS has_rule
FROM splits s
QUALIFY row_number() OVER (PARTITION BY station ORDER BY score DESC NULLS LAST, onset_day) = 1
    AND before_kpa - after_kpa > 10

-- uses: two_week_warmth
WITH trials AS (
    SELECT kind, mean_c, snow_present, unnest(range(21))::INTEGER AS candidate
    FROM (SELECT DISTINCT * FROM snow_observations WHERE snow_present IS NOT NULL) o
    JOIN two_week_warmth w ON w.station = o.station AND period_end - observed_at::DATE BETWEEN 0 AND 13
    WHERE mean_c IS NOT NULL
), scores AS (
    SELECT kind, candidate, count(*) AS observations,
        count(*) FILTER (mean_c > candidate AND snow_present) AS snow_hidden,
        count(*) FILTER (mean_c <= candidate AND NOT snow_present) AS bare_missed
    FROM trials
    GROUP BY kind, candidate
)
SELECT *, row_number() OVER (PARTITION BY kind ORDER BY snow_hidden + bare_missed, candidate) = 1 AS best FROM scores

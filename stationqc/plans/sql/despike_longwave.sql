-- uses: latest_readings
WITH chosen AS (
    SELECT station, ts, ldnco_avg AS raw_value
    FROM latest_readings
    JOIN (
        FROM site_rules WHERE kind = 'despike' QUALIFY rule_id = max(rule_id) OVER (PARTITION BY station)
    ) USING (station)
    WHERE coalesce(start_ts <= ts, true) AND coalesce(ts < end_ts, true)
), slots AS (
    SELECT *, row_number() OVER (PARTITION BY station ORDER BY ts) - 1 AS slot
    FROM (SELECT station, unnest(generate_series(min(ts), max(ts), INTERVAL 10 MINUTE)) AS ts FROM chosen GROUP BY 1)
    LEFT JOIN chosen USING (station, ts)
), tested AS (
    SELECT station, ts, ts::DATE AS day, raw_value, CASE
        WHEN raw_value IS NULL THEN 'missing'
        WHEN abs(raw_value) >= 600 THEN 'range'
        WHEN (abs(lag(raw_value) OVER w) < 600 AND abs(raw_value - lag(raw_value) OVER w) < 20) IS NOT TRUE THEN 'step'
        WHEN slot >= 5 AND max(abs(raw_value)) OVER (w ROWS 5 PRECEDING) > 1000 THEN 'peak'
        ELSE 'kept'
    END AS status
    FROM slots
    WINDOW w AS (PARTITION BY station ORDER BY slot)
), days AS (
    SELECT station, day, median(raw_value) FILTER (status = 'kept') AS middle,
        avg(stddev_samp(raw_value) FILTER (status = 'kept')) OVER (PARTITION BY station) AS spread
    FROM tested
    GROUP BY station, day
), smoothed AS (
    SELECT *, if(count(middle) OVER w = 288, avg(middle) OVER w, NULL) AS baseline
    FROM tested
    JOIN days USING (station, day)
    WINDOW w AS (PARTITION BY station ORDER BY ts ROWS 287 PRECEDING)
)
SELECT station, ts, if(status = 'kept' AND raw_value < baseline + 2 * spread, raw_value, NULL) AS ldnco_avg,
    baseline, spread
FROM smoothed

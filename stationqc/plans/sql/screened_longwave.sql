-- uses: numbered_grid
WITH tested AS (
    SELECT station, ts, raw_value, CASE
        WHEN raw_value IS NULL THEN 'missing'
        WHEN abs(raw_value) >= 600 THEN 'range'
        WHEN (abs(lag(raw_value) OVER w) < 600 AND abs(raw_value - lag(raw_value) OVER w) < 20) IS NOT TRUE THEN 'step'
        WHEN slot >= 5 AND max(abs(raw_value)) OVER (w ROWS 5 PRECEDING) > 1000 THEN 'peak'
        ELSE 'kept'
    END AS status
    FROM (SELECT station, ts, slot, ldnco_avg AS raw_value FROM numbered_grid)
    WINDOW w AS (PARTITION BY station ORDER BY slot)
)
SELECT *, if(status = 'kept', raw_value, NULL) AS ldnco_avg FROM tested

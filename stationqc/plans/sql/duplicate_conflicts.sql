-- uses: record_cells
SELECT station, ts, channel, count(*) AS copies,
    arg_min_null(value, seq) AS earlier_value, arg_max_null(value, seq) AS later_value
FROM record_cells
WHERE is_met
GROUP BY station, ts, channel
HAVING earlier_value IS DISTINCT FROM later_value

-- uses: grid_cells
SELECT station, channel, coalesce(month, 'all') AS period, count(*) AS slots,
    count(*) FILTER (observed) AS observed_slots, count(value) AS valid_slots, count(value) / count(*) AS completeness
FROM (SELECT *, strftime(ts, '%Y-%m') AS month FROM grid_cells)
GROUP BY station, channel, ROLLUP (month)

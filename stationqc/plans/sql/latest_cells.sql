-- uses: record_cells
SELECT station, ts, seq, channel, is_met, is_direction, value
FROM record_cells
WHERE seq IN (SELECT max(seq) FROM station_records GROUP BY station, ts)

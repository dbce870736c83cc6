-- uses: station_time_census, channel_gap_runs
SELECT station, channel, duplicates, missing_slots, off_grid_rows,
    (SELECT max(g.slots) FROM channel_gap_runs g WHERE g.station = s.station AND g.channel = c.channel) AS longest_gap
FROM station_time_census s
JOIN (SELECT DISTINCT station, channel FROM grid_cells) c USING (station)

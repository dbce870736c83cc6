-- uses: grid_slots
SELECT station, min(ts) AS first_ts, max(ts) AS last_ts, slots, count(*) - count(DISTINCT ts) AS duplicates,
    slots - count(DISTINCT ts) AS missing_slots, count(DISTINCT ts) FILTER (slot IS NULL) AS off_grid_rows
FROM station_records
LEFT JOIN grid_slots USING (station, ts)
JOIN (SELECT station, count(*) AS slots FROM grid_slots GROUP BY station) USING (station)
GROUP BY station, slots

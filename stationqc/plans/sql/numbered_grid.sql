-- uses: grid_slots, latest_readings
SELECT station, ts, slot, seq IS NOT NULL AS observed, latest_readings.* EXCLUDE (station, ts, seq)
FROM grid_slots
LEFT JOIN latest_readings USING (station, ts)

-- uses: grid_slots
WITH times AS (
    SELECT station, ts, max(seq) AS seq FROM station_records GROUP BY station, ts
)
SELECT t.station, t.ts, t.seq, s.ts AS slot_ts, (epoch_us(t.ts) - epoch_us(s.ts)) / 1e6 AS offset_seconds,
    EXISTS (SELECT 1 FROM times o WHERE o.station = s.station AND o.ts = s.ts) AS slot_observed
FROM times t
ASOF JOIN grid_slots s ON t.station = s.station AND t.ts >= s.ts
WHERE t.ts <> s.ts

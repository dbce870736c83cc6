WITH times AS (
    SELECT station, ts, (epoch_us(ts) % 600000000 + 600000000) % 600000000 AS since_mark,
        coalesce(ts > lag(ts) OVER (PARTITION BY station ORDER BY ts) + INTERVAL 30 DAY, false) AS opens
    FROM (SELECT DISTINCT station, ts FROM station_records)
), stretches AS (
    SELECT *, count(*) OVER (PARTITION BY station, stretch) AS size
    FROM (SELECT *, count_if(opens) OVER (PARTITION BY station ORDER BY ts) AS stretch FROM times)
), placed AS (
    SELECT *, size < 144 AND size < max(size) OVER (PARTITION BY station) AS far FROM stretches
), beats AS (
    SELECT station, since_mark AS beat
    FROM placed
    WHERE NOT far
    GROUP BY station, since_mark
    QUALIFY row_number() OVER (PARTITION BY station ORDER BY count(*) DESC, since_mark) = 1
), judged AS (
    SELECT seq, station, ts, CASE WHEN far THEN 'far' WHEN since_mark != beat THEN 'off_beat' ELSE 'kept' END AS status
    FROM station_records JOIN placed USING (station, ts) JOIN beats USING (station)
)
SELECT *, min(ts) FILTER (status = 'kept') OVER (PARTITION BY station) AS grid_start,
    max(ts) FILTER (status = 'kept') OVER (PARTITION BY station) AS grid_end
FROM judged

-- uses: hourly_air
WITH RECURSIVE placed AS (
    SELECT station, ts, air_c, easting_m, northing_m FROM hourly_air JOIN stations USING (station)
), linked AS (
    SELECT a.station, b.station AS partner
    FROM placed a
    JOIN placed b ON a.ts = b.ts AND a.station <> b.station
    WHERE sqrt((a.easting_m - b.easting_m) ** 2 + (a.northing_m - b.northing_m) ** 2) <= 25000
    GROUP BY ALL
    HAVING count(*) >= 12 AND isfinite(corr(a.air_c, b.air_c)) AND corr(a.air_c, b.air_c) >= 0.9
), reached AS (
    SELECT DISTINCT station, station AS member FROM station_records
    UNION
    SELECT r.station, partner FROM reached r JOIN linked l ON l.station = member
)
SELECT station, min(member) AS group_id, count(*) AS group_size,
    (SELECT count(*) FROM linked l WHERE l.station = r.station) AS links
FROM reached r
GROUP BY station

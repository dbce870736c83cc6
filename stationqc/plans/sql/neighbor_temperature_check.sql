-- uses: hourly_air
SELECT a.station, a.ts, a.air_c, count(b.station) AS neighbors, if(neighbors >= 2, median(b.air_c), NULL) AS neighbor_c,
    abs(a.air_c - neighbor_c) > 5 AS suspect
FROM hourly_air a
LEFT JOIN hourly_air b ON a.site = b.site AND a.ts = b.ts AND a.station <> b.station
GROUP BY a.station, a.ts, a.air_c

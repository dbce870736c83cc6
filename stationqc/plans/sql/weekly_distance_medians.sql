-- uses: screened_distance
SELECT station, (year(ts) + (month(ts) >= 10)::INTEGER)::INTEGER AS water_year,
    date_trunc('week', ts)::DATE + 6 AS week_end, count(distance_m) AS valid_slots, median(distance_m) AS median
FROM screened_distance
GROUP BY ALL

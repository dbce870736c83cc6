-- uses: weekly_distance_medians
SELECT station, water_year, count(median) AS n_weeks, max(median) AS ground_m,
    first(week_end ORDER BY median DESC, week_end) FILTER (median IS NOT NULL) AS ground_week
FROM weekly_distance_medians
GROUP BY station, water_year

-- uses: range_checked_readings
WITH classed AS (
    SELECT station, len([edge FOR edge IN [0.5, 2, 5, 10] IF wsms_10ft_avg >= edge])::INTEGER AS speed_class,
        floor((winddir_10ft_sd1_wvt + 11.25) / 22.5)::INTEGER AS turned
    FROM range_checked_readings
    WHERE wsms_10ft_avg IS NOT NULL AND winddir_10ft_sd1_wvt IS NOT NULL
)
SELECT station, if(speed_class = 0, -1, (turned % 16 + 16) % 16) AS sector, speed_class, count(*) AS readings,
    count(*) / sum(count(*)) OVER (PARTITION BY station) AS share
FROM classed
GROUP BY station, sector, speed_class

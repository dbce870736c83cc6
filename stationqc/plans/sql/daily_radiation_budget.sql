-- uses: range_checked_readings
SELECT station, ts::DATE AS day, count(*) AS readings, avg(sup_avg - sdn_avg) AS net_shortwave,
    avg(lupco_avg - ldnco_avg) AS net_longwave, net_shortwave + net_longwave AS net_radiation,
    sum(sdn_avg) FILTER (sup_avg > 50) / sum(sup_avg) FILTER (sup_avg > 50) AS albedo
FROM range_checked_readings
WHERE sup_avg + sdn_avg + lupco_avg + ldnco_avg IS NOT NULL
GROUP BY station, day

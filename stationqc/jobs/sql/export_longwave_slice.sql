-- uses: latest_readings
SELECT station, ts, ldnco, ldnco_avg, ldnco_max, ldnco_std, ldnco_min
FROM latest_readings
WHERE ts::DATE BETWEEN '2018-09-01' AND '2019-07-01'

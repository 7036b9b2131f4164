WITH r AS (SELECT City, Country, Latitude, Longitude, dt, month(dt) AS m, AverageTemperature AS temp
  FROM city_temperatures WHERE AverageTemperature IS NOT NULL),
s AS (SELECT City, Country, Latitude, Longitude, m, avg(temp) AS mean_temp, stddev_pop(temp) AS std_temp FROM r GROUP BY 1, 2, 3, 4, 5)
SELECT r.City, r.Country, r.Latitude, r.Longitude, dt, temp, mean_temp, std_temp, (temp - mean_temp) / std_temp AS z
FROM r JOIN s USING (City, Country, Latitude, Longitude, m)
WHERE std_temp > 0 AND abs(temp - mean_temp) > 3 * std_temp

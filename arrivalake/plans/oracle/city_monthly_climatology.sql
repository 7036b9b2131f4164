SELECT City, Country, Latitude, Longitude, CAST(month(dt) AS INTEGER) AS month, count(*) AS n_readings,
  avg(AverageTemperature) AS mean_temp, min(AverageTemperature) AS min_temp, max(AverageTemperature) AS max_temp
FROM city_temperatures WHERE AverageTemperature IS NOT NULL GROUP BY 1, 2, 3, 4, 5

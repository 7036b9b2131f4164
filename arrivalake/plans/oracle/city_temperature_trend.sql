WITH r AS (SELECT City, Country, Latitude, Longitude, dt, year(dt) + (month(dt) - 1) / 12.0 AS t,
  AverageTemperature AS y FROM city_temperatures WHERE AverageTemperature IS NOT NULL)
SELECT City, Country, Latitude, Longitude, count(*) AS n_readings, min(dt) AS first_dt, max(dt) AS last_dt,
  10 * regr_slope(y, t) AS slope_per_decade
FROM r GROUP BY 1, 2, 3, 4 HAVING count(DISTINCT t) >= 2

WITH city AS (
  SELECT DISTINCT state_code, city FROM (
    SELECT CASE WHEN len(string_split(iso_region, '-')) >= 2 THEN string_split(iso_region, '-')[2] END AS state_code,
           municipality AS city FROM airport_codes WHERE iso_country = 'US'
    UNION ALL SELECT state_code, city FROM city_demographics)),
c AS (SELECT city, CAST(count(DISTINCT state_code) AS INTEGER) AS n_states, list_sort(list(DISTINCT state_code)) AS state_codes
      FROM city WHERE city IS NOT NULL AND state_code IS NOT NULL GROUP BY 1 HAVING count(DISTINCT state_code) >= 2),
p AS (SELECT City AS city, count(DISTINCT (City, Latitude, Longitude)) AS wp FROM city_temperatures
      WHERE Country = 'United States' GROUP BY 1)
SELECT c.city, n_states, state_codes, coalesce(wp, 0) AS weather_places FROM c LEFT JOIN p ON c.city = p.city

WITH city AS (
  SELECT state_code, city, CAST('0x' || substr(md5(coalesce(CAST(length(state_code) AS VARCHAR) || ':' || state_code, '~') || coalesce(CAST(length(city) AS VARCHAR) || ':' || city, '~')), 1, 15) AS BIGINT) AS city_id FROM (
    SELECT DISTINCT state_code, city FROM (
      SELECT CASE WHEN len(string_split(iso_region, '-')) >= 2 THEN string_split(iso_region, '-')[2] END AS state_code, municipality AS city FROM airport_codes WHERE iso_country = 'US'
      UNION ALL SELECT state_code, city FROM city_demographics))), airport AS (
  SELECT ident AS icao_code, type, name, elevation_ft, iata_code,
    TRY_CAST(split_part(coordinates, ', ', 2) AS DOUBLE) AS airport_latitude,
    TRY_CAST(split_part(coordinates, ', ', 1) AS DOUBLE) AS airport_longitude,
    CASE WHEN CASE WHEN len(string_split(iso_region, '-')) >= 2 THEN string_split(iso_region, '-')[2] END IS NOT NULL AND municipality IS NOT NULL THEN CAST('0x' || substr(md5(coalesce(CAST(length(CASE WHEN len(string_split(iso_region, '-')) >= 2 THEN string_split(iso_region, '-')[2] END) AS VARCHAR) || ':' || CASE WHEN len(string_split(iso_region, '-')) >= 2 THEN string_split(iso_region, '-')[2] END, '~') || coalesce(CAST(length(municipality) AS VARCHAR) || ':' || municipality, '~')), 1, 15) AS BIGINT) END AS city_id
  FROM airport_codes WHERE iso_country = 'US'), weather AS (
  SELECT r.AverageTemperature AS avg_temp, r.AverageTemperatureUncertainty AS std_temp,
    CASE WHEN regexp_full_match(r.Latitude, '[0-9]+\.[0-9]+[NSEW]') THEN (CASE WHEN right(r.Latitude, 1) = 'S' THEN -1 ELSE 1 END) * CAST(left(r.Latitude, length(r.Latitude) - 1) AS DOUBLE) END AS latitude, CASE WHEN regexp_full_match(r.Longitude, '[0-9]+\.[0-9]+[NSEW]') THEN (CASE WHEN right(r.Longitude, 1) = 'W' THEN -1 ELSE 1 END) * CAST(left(r.Longitude, length(r.Longitude) - 1) AS DOUBLE) END AS longitude, c.city_id
  FROM city_temperatures r LEFT JOIN (SELECT city, city_id FROM city WHERE city IS NOT NULL) c ON r.City = c.city
  WHERE r.dt > DATE '2013-08-01' AND r.AverageTemperature IS NOT NULL AND r.Country = 'United States'), analytics_airport AS (
  SELECT a.name, a.elevation_ft, c.city, s.state, w.avg_temp, w.std_temp, w.longitude, w.latitude
  FROM airport a JOIN weather w ON a.city_id = w.city_id
  LEFT JOIN city c ON a.city_id = c.city_id LEFT JOIN state_codes s ON c.state_code = s.code)
SELECT * FROM analytics_airport

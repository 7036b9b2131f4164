WITH a AS (SELECT ident, TRY_CAST(split_part(coordinates, ', ', 2) AS DOUBLE) AS lat,
  TRY_CAST(split_part(coordinates, ', ', 1) AS DOUBLE) AS lon FROM airport_codes WHERE iso_country = 'US'),
p0 AS (SELECT DISTINCT City, Latitude, Longitude FROM city_temperatures WHERE Country = 'United States'),
p AS (SELECT City, Latitude, Longitude, CASE WHEN regexp_full_match(Latitude, '[0-9]+\.[0-9]+[NSEW]') THEN (CASE WHEN right(Latitude, 1) = 'S' THEN -1 ELSE 1 END) * CAST(left(Latitude, length(Latitude) - 1) AS DOUBLE) END AS plat, CASE WHEN regexp_full_match(Longitude, '[0-9]+\.[0-9]+[NSEW]') THEN (CASE WHEN right(Longitude, 1) = 'W' THEN -1 ELSE 1 END) * CAST(left(Longitude, length(Longitude) - 1) AS DOUBLE) END AS plon FROM p0),
d AS (SELECT ident, City, Latitude, Longitude, plat, plon,
  2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((radians(plat) - radians(lat)) / 2), 2)
     + cos(radians(lat)) * cos(radians(plat)) * pow(sin((radians(plon) - radians(lon)) / 2), 2)))) AS distance_km
  FROM a, p WHERE lat IS NOT NULL AND lon IS NOT NULL AND plat IS NOT NULL AND plon IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY ident ORDER BY distance_km, City, Latitude, Longitude) AS rn FROM d)
SELECT ident, City AS place_city, plat AS place_latitude, plon AS place_longitude, distance_km FROM r WHERE rn = 1

WITH records AS (
  SELECT * EXCLUDE (version_no) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY source_file, cicid
      ORDER BY dtadfile DESC NULLS LAST, "cicid" ASC NULLS FIRST, "i94yr" ASC NULLS FIRST, "i94mon" ASC NULLS FIRST, "i94cit" ASC NULLS FIRST, "i94res" ASC NULLS FIRST, "i94port" ASC NULLS FIRST, "arrdate" ASC NULLS FIRST, "i94mode" ASC NULLS FIRST, "i94addr" ASC NULLS FIRST, "depdate" ASC NULLS FIRST, "i94bir" ASC NULLS FIRST, "i94visa" ASC NULLS FIRST, "count" ASC NULLS FIRST, "dtadfile" ASC NULLS FIRST, "visapost" ASC NULLS FIRST, "occup" ASC NULLS FIRST, "entdepa" ASC NULLS FIRST, "entdepd" ASC NULLS FIRST, "entdepu" ASC NULLS FIRST, "matflag" ASC NULLS FIRST, "biryear" ASC NULLS FIRST, "dtaddto" ASC NULLS FIRST, "gender" ASC NULLS FIRST, "insnum" ASC NULLS FIRST, "airline" ASC NULLS FIRST, "admnum" ASC NULLS FIRST, "fltno" ASC NULLS FIRST, "visatype" ASC NULLS FIRST, "source_file" ASC NULLS FIRST) AS version_no
    FROM i94_arrivals)
  WHERE version_no = 1
),
a AS (SELECT ident, TRY_CAST(split_part(coordinates, ', ', 2) AS DOUBLE) AS lat,
  TRY_CAST(split_part(coordinates, ', ', 1) AS DOUBLE) AS lon FROM airport_codes WHERE iso_country = 'US'),
p0 AS (SELECT DISTINCT City, Latitude, Longitude FROM city_temperatures WHERE Country = 'United States'),
p AS (SELECT City, Latitude, Longitude, CASE WHEN regexp_full_match(Latitude, '[0-9]+\.[0-9]+[NSEW]') THEN (CASE WHEN right(Latitude, 1) = 'S' THEN -1 ELSE 1 END) * CAST(left(Latitude, length(Latitude) - 1) AS DOUBLE) END AS plat, CASE WHEN regexp_full_match(Longitude, '[0-9]+\.[0-9]+[NSEW]') THEN (CASE WHEN right(Longitude, 1) = 'W' THEN -1 ELSE 1 END) * CAST(left(Longitude, length(Longitude) - 1) AS DOUBLE) END AS plon FROM p0),
d AS (SELECT ident, City, Latitude, Longitude, plat, plon,
  2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((radians(plat) - radians(lat)) / 2), 2)
     + cos(radians(lat)) * cos(radians(plat)) * pow(sin((radians(plon) - radians(lon)) / 2), 2)))) AS distance_km
  FROM a, p WHERE lat IS NOT NULL AND lon IS NOT NULL AND plat IS NOT NULL AND plon IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY ident ORDER BY distance_km, City, Latitude, Longitude) AS rn FROM d),
ports AS (SELECT iata_code AS port, min(ident) AS ident FROM airport_codes WHERE iso_country = 'US' AND iata_code IS NOT NULL GROUP BY iata_code),
arrivals AS (SELECT row_number() OVER () AS id, nullif(regexp_extract(source_file, 'i94_(.*?)_sub', 1), '') AS monthYear, CAST(trunc(cicid) AS INT) AS cicid,
  DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INT) AS arrival_day, i94port AS port FROM records),
found AS (SELECT a.*, r.City AS place_city, t.dt, t.AverageTemperature,
    row_number() OVER (PARTITION BY a.id ORDER BY t.dt DESC NULLS LAST) AS latest
  FROM arrivals a LEFT JOIN ports USING (port) LEFT JOIN (SELECT * FROM r WHERE rn = 1) r USING (ident)
  LEFT JOIN city_temperatures t ON t.Country = 'United States' AND t.City = r.City AND t.Latitude = r.Latitude AND t.Longitude = r.Longitude
    AND month(t.dt) = month(a.arrival_day) AND t.dt <= a.arrival_day AND t.AverageTemperature IS NOT NULL AND NOT isnan(t.AverageTemperature))
SELECT monthYear, cicid, arrival_day, port, place_city, CAST(dt AS DATE) AS reading_date, AverageTemperature AS temp FROM found WHERE latest = 1

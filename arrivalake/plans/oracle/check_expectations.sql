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
  LEFT JOIN city c ON a.city_id = c.city_id LEFT JOIN state_codes s ON c.state_code = s.code), person AS (
  SELECT TRY_CAST(trunc(cicid) AS INTEGER) AS cicid, TRY_CAST(trunc(i94res) AS INTEGER) AS from_country_code, TRY_CAST(trunc(i94bir) AS INTEGER) AS age,
    TRY_CAST(trunc(i94visa) AS INTEGER) AS visa_code, visapost AS visa_post, occup AS occupation, visatype AS visa_type,
    TRY_CAST(trunc(biryear) AS INTEGER) AS birth_year, CASE WHEN gender = 'X' THEN 'O' ELSE gender END AS gender, nullif(regexp_extract(source_file, 'i94_(.*?)_sub', 1), '') AS monthYear
  FROM i94_arrivals), trip AS (
  SELECT TRY_CAST(trunc(cicid) AS INTEGER) AS cicid, TRY_CAST(trunc(admnum) AS BIGINT) AS admnum, i94port AS iata_code, i94addr AS state_code, airline,
    fltno, entdepa, entdepd, entdepu, matflag, CAST((DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INTEGER)) AS TIMESTAMP) AS arrival_date, CAST((DATE '1960-01-01' + TRY_CAST(trunc(depdate) AS INTEGER)) AS TIMESTAMP) AS departure_date,
    CAST(CASE WHEN regexp_full_match(dtaddto, '[0-9]{8}') THEN CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) END AS TIMESTAMP) AS deadline_departure, nullif(regexp_extract(source_file, 'i94_(.*?)_sub', 1), '') AS monthYear
  FROM i94_arrivals), state_demo AS (
  SELECT state_code, avg(median_age) AS median_age, CAST(sum(total_population) AS BIGINT) AS total_population,
    CAST(sum(foreign_born) AS BIGINT) AS foreign_born
  FROM city_demographics WHERE city IS NOT NULL AND state_code IS NOT NULL GROUP BY 1), joined AS (
  SELECT p.cicid, p.age, p.occupation, p.gender, p.monthYear, k.country AS from_country, s.state, t.state_code
  FROM person p LEFT JOIN trip t ON p.monthYear = t.monthYear AND p.cicid = t.cicid
  LEFT JOIN country_codes k ON p.from_country_code = k.code LEFT JOIN state_codes s ON t.state_code = s.code), analytics_immigration AS (
  SELECT j.cicid, j.age, j.occupation, j.gender, j.monthYear, j.from_country, j.state, d.median_age,
    d.total_population, d.foreign_born
  FROM joined j JOIN state_demo d ON j.state_code = d.state_code),
m AS (SELECT (SELECT monthYear FROM (SELECT DISTINCT nullif(regexp_extract(source_file, 'i94_(.*?)_sub', 1), '') AS monthYear FROM i94_arrivals) ORDER BY (year(CAST(try_strptime(monthYear, '%b%y') AS DATE)) * 12 + month(CAST(try_strptime(monthYear, '%b%y') AS DATE)) - 1) DESC LIMIT 1) AS month),
s AS (SELECT state FROM analytics_airport WHERE state IS NOT NULL GROUP BY state ORDER BY count(*) DESC, state LIMIT 1),
k AS (SELECT from_country FROM analytics_immigration, m WHERE monthYear = m.month AND from_country IS NOT NULL
      GROUP BY from_country ORDER BY count(*) DESC, from_country LIMIT 1),
actual AS (SELECT
  (SELECT round_even(avg(avg_temp), 2) FROM analytics_airport WHERE state = (SELECT state FROM s)) AS temp,
  (SELECT CAST(min(age) AS DOUBLE) FROM analytics_immigration, m WHERE monthYear = m.month AND from_country = (SELECT from_country FROM k)) AS lo,
  (SELECT CAST(max(age) AS DOUBLE) FROM analytics_immigration, m WHERE monthYear = m.month AND from_country = (SELECT from_country FROM k)) AS hi),
raw_temp AS (SELECT round_even(avg(r.AverageTemperature), 2) AS v
  FROM airport_codes a JOIN state_codes sc ON CASE WHEN len(string_split(a.iso_region, '-')) >= 2 THEN string_split(a.iso_region, '-')[2] END = sc.code
  JOIN city_temperatures r ON r.City = a.municipality
  WHERE a.iso_country = 'US' AND sc.state = (SELECT state FROM s) AND r.dt > DATE '2013-08-01'
    AND r.AverageTemperature IS NOT NULL AND r.Country = 'United States'),
p AS (SELECT TRY_CAST(trunc(cicid) AS INTEGER) AS id, TRY_CAST(trunc(i94bir) AS INTEGER) AS age FROM i94_arrivals, m
      WHERE nullif(regexp_extract(source_file, 'i94_(.*?)_sub', 1), '') = m.month AND TRY_CAST(trunc(i94res) AS INTEGER) IN (SELECT CAST(code AS INTEGER) FROM country_codes WHERE country = (SELECT from_country FROM k))),
t AS (SELECT TRY_CAST(trunc(cicid) AS INTEGER) AS id FROM i94_arrivals, m
      WHERE nullif(regexp_extract(source_file, 'i94_(.*?)_sub', 1), '') = m.month AND i94addr IN (SELECT state_code FROM city_demographics WHERE city IS NOT NULL AND state_code IS NOT NULL)),
raw_ages AS (SELECT CAST(min(age) AS DOUBLE) AS lo, CAST(max(age) AS DOUBLE) AS hi FROM p JOIN t USING (id)),
r AS (SELECT 'avg_temperature' AS name, (SELECT v FROM raw_temp) AS expected, temp AS actual FROM actual
  UNION ALL SELECT 'min_age', (SELECT lo FROM raw_ages), lo FROM actual
  UNION ALL SELECT 'max_age', (SELECT hi FROM raw_ages), hi FROM actual)
SELECT name, expected, actual, coalesce(abs(actual - expected) <= 1e-9, false) AS passed FROM r

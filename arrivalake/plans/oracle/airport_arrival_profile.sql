WITH records AS (
  SELECT * EXCLUDE (version_no) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY source_file, cicid
      ORDER BY dtadfile DESC NULLS LAST, "cicid" ASC NULLS FIRST, "i94yr" ASC NULLS FIRST, "i94mon" ASC NULLS FIRST, "i94cit" ASC NULLS FIRST, "i94res" ASC NULLS FIRST, "i94port" ASC NULLS FIRST, "arrdate" ASC NULLS FIRST, "i94mode" ASC NULLS FIRST, "i94addr" ASC NULLS FIRST, "depdate" ASC NULLS FIRST, "i94bir" ASC NULLS FIRST, "i94visa" ASC NULLS FIRST, "count" ASC NULLS FIRST, "dtadfile" ASC NULLS FIRST, "visapost" ASC NULLS FIRST, "occup" ASC NULLS FIRST, "entdepa" ASC NULLS FIRST, "entdepd" ASC NULLS FIRST, "entdepu" ASC NULLS FIRST, "matflag" ASC NULLS FIRST, "biryear" ASC NULLS FIRST, "dtaddto" ASC NULLS FIRST, "gender" ASC NULLS FIRST, "insnum" ASC NULLS FIRST, "airline" ASC NULLS FIRST, "admnum" ASC NULLS FIRST, "fltno" ASC NULLS FIRST, "visatype" ASC NULLS FIRST, "source_file" ASC NULLS FIRST) AS version_no
    FROM i94_arrivals)
  WHERE version_no = 1
), us AS (
  SELECT ident AS icao_code, name, iata_code, municipality AS city,
    CASE WHEN len(string_split(iso_region, '-')) >= 2 THEN string_split(iso_region, '-')[2] END AS state_code
  FROM airport_codes WHERE iso_country = 'US'),
known AS (SELECT icao_code, name, iata_code, CASE WHEN state_code IS NOT NULL THEN city END AS city,
    CASE WHEN city IS NOT NULL THEN state_code END AS state_code FROM us)
SELECT icao_code, name, iata_code, city, state_code,
  (SELECT min(s.state) FROM state_codes s WHERE s.code = k.state_code) AS state,
  (SELECT avg(t.AverageTemperature) FROM city_temperatures t
    WHERE t.City = k.city AND t.Country = 'United States' AND t.dt > DATE '2013-08-01') AS avg_temp,
  (SELECT max(d.total_population) FROM city_demographics d WHERE d.city = k.city AND d.state_code = k.state_code) AS population,
  (SELECT count(*) FROM records r WHERE r.i94port = k.iata_code) AS n_records
FROM known k

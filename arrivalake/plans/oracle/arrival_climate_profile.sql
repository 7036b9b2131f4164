WITH records AS (
  SELECT * EXCLUDE (version_no) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY source_file, cicid
      ORDER BY dtadfile DESC NULLS LAST, "cicid" ASC NULLS FIRST, "i94yr" ASC NULLS FIRST, "i94mon" ASC NULLS FIRST, "i94cit" ASC NULLS FIRST, "i94res" ASC NULLS FIRST, "i94port" ASC NULLS FIRST, "arrdate" ASC NULLS FIRST, "i94mode" ASC NULLS FIRST, "i94addr" ASC NULLS FIRST, "depdate" ASC NULLS FIRST, "i94bir" ASC NULLS FIRST, "i94visa" ASC NULLS FIRST, "count" ASC NULLS FIRST, "dtadfile" ASC NULLS FIRST, "visapost" ASC NULLS FIRST, "occup" ASC NULLS FIRST, "entdepa" ASC NULLS FIRST, "entdepd" ASC NULLS FIRST, "entdepu" ASC NULLS FIRST, "matflag" ASC NULLS FIRST, "biryear" ASC NULLS FIRST, "dtaddto" ASC NULLS FIRST, "gender" ASC NULLS FIRST, "insnum" ASC NULLS FIRST, "airline" ASC NULLS FIRST, "admnum" ASC NULLS FIRST, "fltno" ASC NULLS FIRST, "visatype" ASC NULLS FIRST, "source_file" ASC NULLS FIRST) AS version_no
    FROM i94_arrivals)
  WHERE version_no = 1
), city AS (
  SELECT DISTINCT state_code, city FROM (
    SELECT CASE WHEN len(string_split(iso_region, '-')) >= 2 THEN string_split(iso_region, '-')[2] END AS state_code,
           municipality AS city FROM airport_codes WHERE iso_country = 'US'
    UNION ALL SELECT state_code, city FROM city_demographics)),
n AS (SELECT i94addr AS state_code, CAST(month((DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INTEGER))) AS INTEGER) AS month, count(*) AS n_records
      FROM records WHERE i94addr IS NOT NULL AND (DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INTEGER)) IS NOT NULL GROUP BY 1, 2),
names AS (SELECT DISTINCT state_code, city FROM city WHERE state_code IS NOT NULL AND city IS NOT NULL),
t AS (SELECT names.state_code, CAST(month(dt) AS INTEGER) AS month, avg(AverageTemperature) AS mean_temp
      FROM city_temperatures r JOIN names ON r.City = names.city
      WHERE r.Country = 'United States' AND r.AverageTemperature IS NOT NULL GROUP BY 1, 2)
SELECT n.state_code, n.month, n_records, mean_temp FROM n LEFT JOIN t ON n.state_code = t.state_code AND n.month = t.month

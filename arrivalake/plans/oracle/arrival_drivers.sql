WITH records AS (
  SELECT * EXCLUDE (version_no) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY source_file, cicid
      ORDER BY dtadfile DESC NULLS LAST, "cicid" ASC NULLS FIRST, "i94yr" ASC NULLS FIRST, "i94mon" ASC NULLS FIRST, "i94cit" ASC NULLS FIRST, "i94res" ASC NULLS FIRST, "i94port" ASC NULLS FIRST, "arrdate" ASC NULLS FIRST, "i94mode" ASC NULLS FIRST, "i94addr" ASC NULLS FIRST, "depdate" ASC NULLS FIRST, "i94bir" ASC NULLS FIRST, "i94visa" ASC NULLS FIRST, "count" ASC NULLS FIRST, "dtadfile" ASC NULLS FIRST, "visapost" ASC NULLS FIRST, "occup" ASC NULLS FIRST, "entdepa" ASC NULLS FIRST, "entdepd" ASC NULLS FIRST, "entdepu" ASC NULLS FIRST, "matflag" ASC NULLS FIRST, "biryear" ASC NULLS FIRST, "dtaddto" ASC NULLS FIRST, "gender" ASC NULLS FIRST, "insnum" ASC NULLS FIRST, "airline" ASC NULLS FIRST, "admnum" ASC NULLS FIRST, "fltno" ASC NULLS FIRST, "visatype" ASC NULLS FIRST, "source_file" ASC NULLS FIRST) AS version_no
    FROM i94_arrivals)
  WHERE version_no = 1
),
cities AS (SELECT state_code, city, max(total_population) AS pop FROM city_demographics
           WHERE city IS NOT NULL AND state_code IS NOT NULL GROUP BY 1, 2 HAVING max(total_population) IS NOT NULL),
p AS (SELECT state_code, CAST(sum(pop) AS BIGINT) AS population FROM cities GROUP BY 1),
n AS (SELECT i94addr AS state_code, count(*) AS n FROM records GROUP BY 1),
per_capita AS (SELECT p.state_code, population, coalesce(n, 0) * 100000.0 / population AS per_100k FROM p LEFT JOIN n ON p.state_code = n.state_code),
people AS (SELECT state_code, avg(median_age) AS median_age, sum(foreign_born) / nullif(sum(total_population), 0) AS foreign_born_share
           FROM city_demographics WHERE city IS NOT NULL AND state_code IS NOT NULL GROUP BY 1),
places AS (SELECT DISTINCT state_code, city FROM (
  SELECT CASE WHEN len(string_split(iso_region, '-')) >= 2 THEN string_split(iso_region, '-')[2] END AS state_code, municipality AS city FROM airport_codes WHERE iso_country = 'US'
  UNION ALL SELECT state_code, city FROM city_demographics)),
climate AS (SELECT state_code, avg(AverageTemperature) AS mean_temp FROM places JOIN city_temperatures t ON t.City = places.city
            WHERE Country = 'United States' AND AverageTemperature IS NOT NULL GROUP BY 1),
pairs AS (
  SELECT 'population' AS factor, CAST(population AS DOUBLE) AS x, per_100k AS y FROM per_capita
  UNION ALL SELECT 'median_age', median_age, per_100k FROM per_capita JOIN people USING (state_code)
  UNION ALL SELECT 'foreign_born_share', foreign_born_share, per_100k FROM per_capita JOIN people USING (state_code)
  UNION ALL SELECT 'mean_temp', mean_temp, per_100k FROM per_capita JOIN climate USING (state_code)),
found AS (SELECT * FROM pairs WHERE isfinite(x) AND isfinite(y))
SELECT f.factor, count(x) AS n_states, CASE WHEN count(x) >= 3 AND min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM (VALUES ('population'), ('median_age'), ('foreign_born_share'), ('mean_temp')) f(factor) LEFT JOIN found ON f.factor = found.factor GROUP BY 1

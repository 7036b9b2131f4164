WITH person AS (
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
  FROM joined j JOIN state_demo d ON j.state_code = d.state_code)
SELECT monthYear, from_country, min(age) AS min_age, max(age) AS max_age, count(*) AS n_rows
FROM analytics_immigration GROUP BY 1, 2
